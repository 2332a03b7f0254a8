-- Expected CLV gain of every campaign per cohort, from the cohorts' sizes and averages at the last actual month.
WITH c AS (
  SELECT micro_segment_id AS cohort, COUNT(DISTINCT client_id) AS clients, AVG(current_clv) AS avg_clv
  FROM (SELECT DISTINCT * FROM clv_projection)
  WHERE reporting_date = (SELECT MAX(reporting_date) FROM clv_projection WHERE observation_type = 'Historical') GROUP BY 1),
g AS (
  SELECT campaign_id, cohort_from,
    COALESCE(SUM(CAST(probability_after - probability_before AS DOUBLE) * avg_clv), 0) AS gain_per_client
  FROM transition_matrix LEFT JOIN c ON c.cohort = cohort_to GROUP BY 1, 2)
SELECT campaign_id, cohort_from, COALESCE(clients, 0) AS clients, gain_per_client,
  COALESCE(clients, 0) * gain_per_client AS total_gain,
  CAST(ROW_NUMBER() OVER (PARTITION BY cohort_from ORDER BY gain_per_client DESC, campaign_id) AS INTEGER) AS campaign_rank
FROM g LEFT JOIN c ON c.cohort = cohort_from
