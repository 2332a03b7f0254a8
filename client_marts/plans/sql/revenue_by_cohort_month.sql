-- Clients and revenue per CLV cohort and month up to the latest revenue month.
WITH c AS (SELECT DISTINCT client_id, reporting_date, micro_segment_id AS clv_cohort FROM clv_projection
           WHERE reporting_date <= (SELECT MAX(reporting_date) FROM client_revenue)),
t AS (SELECT client_id, reporting_date, SUM(revenue) AS total FROM client_revenue GROUP BY 1, 2)
SELECT c.reporting_date, c.clv_cohort, COUNT(DISTINCT c.client_id) AS clients,
  COUNT(DISTINCT CASE WHEN t.total IS NOT NULL THEN c.client_id END) AS clients_with_revenue,
  CAST(SUM(t.total) AS DECIMAL(28,2)) AS revenue
FROM c LEFT JOIN t ON c.client_id = t.client_id AND c.reporting_date = t.reporting_date
GROUP BY 1, 2
