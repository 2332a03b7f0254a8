-- Monthly revenue per business segment and its share of the month's revenue.
WITH t AS (SELECT client_id, reporting_date, SUM(revenue) AS total FROM client_revenue
           WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT DISTINCT client_id, reporting_date, business_segment_id FROM business_segment WHERE business_segment_id IS NOT NULL),
m AS (SELECT reporting_date, SUM(total) AS month_total FROM t GROUP BY 1)
SELECT t.reporting_date, b.business_segment_id, COUNT(DISTINCT t.client_id) AS clients,
  CAST(SUM(t.total) AS DECIMAL(28,2)) AS revenue,
  CAST(SUM(t.total) AS DOUBLE) / CAST(ANY_VALUE(m.month_total) AS DOUBLE) AS share
FROM t LEFT JOIN b ON t.client_id = b.client_id AND t.reporting_date = b.reporting_date
JOIN m ON m.reporting_date = t.reporting_date
GROUP BY 1, 2
