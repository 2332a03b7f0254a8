-- Clients with revenue that each input covers, for every revenue month from the input's first date on.
WITH a AS (SELECT DISTINCT client_id, reporting_date FROM client_revenue),
m AS (SELECT reporting_date, COUNT(DISTINCT client_id) AS active_clients FROM a WHERE reporting_date IS NOT NULL GROUP BY 1),
i AS (
  SELECT 'scores' AS input_name, client_id, reporting_date FROM scores WHERE sample_id = 1 AND model_id = 2
  UNION SELECT 'segmentation', client_id, reporting_date FROM segmentation WHERE seg_id = 1
  UNION SELECT 'business_segment', client_id, reporting_date FROM business_segment
  UNION SELECT 'clv_projection', client_id, reporting_date FROM clv_projection),
s AS (SELECT input_name, MIN(reporting_date) AS start FROM i GROUP BY 1),
f AS (
  SELECT i.input_name, i.reporting_date, COUNT(a.client_id) AS covered, COUNT(*) - COUNT(a.client_id) AS inactive
  FROM i LEFT JOIN a ON a.client_id = i.client_id AND a.reporting_date = i.reporting_date GROUP BY 1, 2)
SELECT s.input_name, m.reporting_date, m.active_clients, COALESCE(covered, 0) AS covered_clients,
  COALESCE(inactive, 0) AS inactive_clients, CAST(COALESCE(covered, 0) AS DOUBLE) / NULLIF(active_clients, 0) AS coverage
FROM s JOIN m ON m.reporting_date >= s.start
LEFT JOIN f ON f.input_name = s.input_name AND f.reporting_date = m.reporting_date
