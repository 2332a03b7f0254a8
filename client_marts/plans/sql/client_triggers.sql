-- Months in which one of four values of a client turned, against its preceding date in the same series.
WITH totals AS (
  SELECT client_id, reporting_date, SUM(revenue) AS total FROM client_revenue
  WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL GROUP BY 1, 2),
sums AS (
  SELECT client_id, reporting_date,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
    - SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS growth
  FROM totals),
series AS (
  SELECT DISTINCT client_id, reporting_date, 'churn_risk' AS trigger_type, score AS v FROM scores
  WHERE sample_id = 1 AND model_id = 2 AND score BETWEEN 0 AND 1
  UNION ALL SELECT DISTINCT client_id, reporting_date, 'cohort_change', micro_segment_id FROM clv_projection
  WHERE observation_type = 'Historical' AND micro_segment_id IS NOT NULL
  UNION ALL SELECT client_id, reporting_date, 'segment_change', MIN(business_segment_id) FROM business_segment
  GROUP BY 1, 2 HAVING COUNT(DISTINCT business_segment_id) = 1
  UNION ALL SELECT client_id, reporting_date, 'growth_lost', CAST(growth > 0 AS INTEGER) FROM sums WHERE growth IS NOT NULL),
moves AS (
  SELECT *, LAG(v) OVER (PARTITION BY client_id, trigger_type ORDER BY reporting_date) AS p FROM series)
SELECT client_id, reporting_date, trigger_type, CAST(p AS DOUBLE) AS from_value, CAST(v AS DOUBLE) AS to_value FROM moves
WHERE CASE trigger_type WHEN 'churn_risk' THEN p < 0.5 AND v >= 0.5 WHEN 'growth_lost' THEN p = 1 AND v = 0 ELSE p <> v END
