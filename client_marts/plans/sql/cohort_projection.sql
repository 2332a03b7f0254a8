-- Expected clients per cohort over 12 applications of the pooled transition matrix.
WITH RECURSIVE p AS (
  SELECT cohort_from, cohort_to, COALESCE(AVG(CAST(probability_before AS DOUBLE)), 0) AS p
  FROM transition_matrix WHERE cohort_from IS NOT NULL AND cohort_to IS NOT NULL GROUP BY 1, 2),
start AS (SELECT micro_segment_id AS cohort, CAST(COUNT(DISTINCT client_id) AS DOUBLE) AS v FROM clv_projection
          WHERE observation_type = 'Historical' AND micro_segment_id IS NOT NULL
            AND reporting_date = (SELECT MAX(reporting_date) FROM clv_projection WHERE observation_type = 'Historical')
          GROUP BY 1),
cohorts AS (SELECT cohort_from AS cohort FROM p UNION SELECT cohort_to FROM p UNION SELECT cohort FROM start),
steps AS (
  SELECT 0 AS step, c.cohort, COALESCE(s.v, 0) AS v FROM cohorts c LEFT JOIN start s ON s.cohort = c.cohort
  UNION ALL
  SELECT st.step + 1, c.cohort,
    (SELECT COALESCE(SUM(x.v * p.p), 0) FROM steps x JOIN p ON p.cohort_from = x.cohort
     WHERE x.step = st.step AND p.cohort_to = c.cohort)
  FROM (SELECT DISTINCT step FROM steps) st CROSS JOIN cohorts c WHERE st.step < 12)
SELECT CAST(step AS INTEGER) AS step, CAST(cohort AS INTEGER) AS cohort, v AS expected_clients FROM steps
