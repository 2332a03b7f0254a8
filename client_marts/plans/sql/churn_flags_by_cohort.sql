-- Observed churn rate per CLV cohort and month, sample 1 and model 2.
WITH s AS (SELECT DISTINCT * FROM scores WHERE sample_id = 1 AND model_id = 2 AND flag IS NOT NULL),
c AS (SELECT DISTINCT client_id, reporting_date, micro_segment_id FROM clv_projection)
SELECT s.reporting_date, c.micro_segment_id AS clv_cohort, COUNT(*) AS labelled, CAST(SUM(s.flag) AS BIGINT) AS churned,
  CAST(SUM(s.flag) AS DOUBLE) / COUNT(*) AS churn_rate
FROM s LEFT JOIN c ON s.client_id = c.client_id AND s.reporting_date = c.reporting_date
GROUP BY 1, 2
