-- Client-month totals against the client's total 12 calendar months earlier.
WITH t AS (SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total
           FROM client_revenue WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL GROUP BY 1, 2)
SELECT a.client_id, a.reporting_date, a.total AS total_revenue, b.total AS prior_year_revenue,
  CASE WHEN b.total <> 0 THEN CAST(a.total - b.total AS DOUBLE) / ABS(CAST(b.total AS DOUBLE)) END AS yoy_growth
FROM t a LEFT JOIN t b ON a.client_id = b.client_id AND b.reporting_date = CAST(a.reporting_date - INTERVAL 12 MONTH AS DATE)
