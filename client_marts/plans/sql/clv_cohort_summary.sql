-- Clients and CLV per cohort at the last actual CLV month.
WITH d AS (SELECT DISTINCT * FROM clv_projection
           WHERE reporting_date = (SELECT MAX(reporting_date) FROM clv_projection WHERE observation_type = 'Historical'))
SELECT micro_segment_id AS clv_cohort, COUNT(DISTINCT client_id) AS clients,
  CAST(SUM(current_clv) AS DECIMAL(28,2)) AS total_clv, AVG(CAST(current_clv AS DOUBLE)) AS avg_clv,
  MIN(current_clv) AS min_clv, MAX(current_clv) AS max_clv
FROM d GROUP BY 1
