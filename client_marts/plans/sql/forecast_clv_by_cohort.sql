-- Forecast CLV per month and cohort over rows labelled exactly 'Future'.
WITH d AS (SELECT DISTINCT * FROM clv_projection WHERE observation_type = 'Future')
SELECT reporting_date, micro_segment_id AS clv_cohort, COUNT(DISTINCT client_id) AS clients,
  CAST(SUM(current_clv) AS DECIMAL(28,2)) AS total_clv, AVG(CAST(current_clv AS DOUBLE)) AS avg_clv
FROM d GROUP BY 1, 2
