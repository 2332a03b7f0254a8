-- Total CLV at each date and the one before, split into clients gained and lost, margin and retention.
WITH d AS (SELECT reporting_date, LAG(reporting_date) OVER (ORDER BY reporting_date) AS prior
           FROM (SELECT DISTINCT reporting_date FROM clv_drivers)),
v AS (SELECT client_id, reporting_date, CAST(monthly_margin AS DOUBLE) AS m,
        (SELECT SUM(POWER(CAST(retention_rate AS DOUBLE) / 1.01, k)) FROM range(36) t(k)) AS a
      FROM (SELECT DISTINCT * FROM clv_drivers) WHERE monthly_margin IS NOT NULL AND retention_rate IS NOT NULL),
b AS (
  SELECT COALESCE(x.d, y.d) AS reporting_date, x.m AS m1, x.a AS a1, y.m AS m0, y.a AS a0
  FROM (SELECT v.*, reporting_date AS d FROM v) x
  FULL JOIN (SELECT v.*, d.reporting_date AS d FROM v JOIN d ON d.prior = v.reporting_date) y ON x.client_id = y.client_id AND x.d = y.d)
SELECT d.reporting_date, COALESCE(SUM(m0 * a0), 0) AS opening_clv,
  COALESCE(SUM(CASE WHEN m0 IS NULL THEN m1 * a1 END), 0) AS gained_clv,
  COALESCE(SUM(CASE WHEN m1 IS NULL THEN -m0 * a0 END), 0) AS lost_clv,
  COALESCE(SUM((m1 - m0) * (a0 + a1) / 2), 0) AS margin_effect,
  COALESCE(SUM((a1 - a0) * (m0 + m1) / 2), 0) AS retention_effect, COALESCE(SUM(m1 * a1), 0) AS closing_clv
FROM d LEFT JOIN b ON b.reporting_date = d.reporting_date WHERE prior IS NOT NULL GROUP BY 1
