-- Mean score and observed churn rate per business segment and month, sample 1 and model 2.
WITH s AS (SELECT DISTINCT * FROM scores WHERE sample_id = 1 AND model_id = 2),
b AS (SELECT DISTINCT client_id, reporting_date, business_segment_id FROM business_segment
      WHERE business_segment_id IS NOT NULL)
SELECT s.reporting_date, b.business_segment_id, COUNT(*) AS scored, AVG(s.score) AS mean_score,
  COUNT(s.flag) AS labelled, CAST(SUM(s.flag) AS BIGINT) AS churned,
  CASE WHEN COUNT(s.flag) > 0 THEN CAST(SUM(s.flag) AS DOUBLE) / COUNT(s.flag) END AS churn_rate
FROM s LEFT JOIN b ON s.client_id = b.client_id AND s.reporting_date = b.reporting_date
GROUP BY 1, 2
