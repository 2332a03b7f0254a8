-- CLV and cohort at the last actual month against 12 months earlier, per client.
WITH h AS (SELECT DISTINCT * FROM clv_projection WHERE observation_type = 'Historical'),
t0 AS (SELECT MAX(reporting_date) AS d FROM h)
SELECT a.client_id, a.current_clv AS clv_prior, b.current_clv AS clv_t0, b.current_clv - a.current_clv AS change,
  a.micro_segment_id AS cohort_prior, b.micro_segment_id AS cohort_t0
FROM h a JOIN h b ON a.client_id = b.client_id
WHERE b.reporting_date = (SELECT d FROM t0) AND a.reporting_date = CAST((SELECT d FROM t0) - INTERVAL 12 MONTH AS DATE)
