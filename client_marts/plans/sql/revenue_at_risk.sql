-- Last-year revenue of current clients and of those scored at or above 0.5, per business segment.
WITH s AS (SELECT * FROM scores WHERE sample_id = 1),
sd AS (SELECT MAX(reporting_date) AS d FROM s),
cur AS (SELECT DISTINCT client_id FROM s WHERE reporting_date = (SELECT d FROM sd)),
risk AS (SELECT client_id, MAX(CASE WHEN score >= 0.5 THEN 1 ELSE 0 END) AS at_risk FROM s
         WHERE model_id = 2 AND reporting_date = (SELECT d FROM sd) GROUP BY 1),
seg AS (SELECT DISTINCT client_id, business_segment_id FROM business_segment
        WHERE business_segment_id IS NOT NULL AND reporting_date = (SELECT d FROM sd)),
rd AS (SELECT MAX(reporting_date) AS d FROM client_revenue),
r AS (SELECT client_id, SUM(revenue) AS revenue_12m FROM client_revenue
      WHERE client_id IS NOT NULL
        AND reporting_date >= CAST(date_trunc('month', (SELECT d FROM rd)) - INTERVAL 11 MONTH AS DATE)
        AND reporting_date <= (SELECT d FROM rd)
      GROUP BY 1),
x AS (SELECT seg.business_segment_id, COALESCE(risk.at_risk, 0) = 1 AS at_risk, COALESCE(r.revenue_12m, 0) AS rev
      FROM cur LEFT JOIN risk USING (client_id) LEFT JOIN r USING (client_id) LEFT JOIN seg USING (client_id))
SELECT business_segment_id, COUNT(*) AS clients, COUNT(*) FILTER (WHERE at_risk) AS at_risk_clients,
  CAST(SUM(rev) AS DECIMAL(28,2)) AS revenue_12m,
  CAST(COALESCE(SUM(rev) FILTER (WHERE at_risk), 0) AS DECIMAL(28,2)) AS at_risk_revenue
FROM x GROUP BY 1
