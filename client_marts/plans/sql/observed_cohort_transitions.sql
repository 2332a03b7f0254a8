-- Observed moves between cohorts over calendar-consecutive actual months.
WITH h AS (SELECT DISTINCT client_id, year(reporting_date) * 12 + month(reporting_date) AS m, micro_segment_id AS c
           FROM clv_projection WHERE observation_type = 'Historical' AND micro_segment_id IS NOT NULL),
moves AS (SELECT a.c AS cohort_from, b.c AS cohort_to, COUNT(*) AS transitions
          FROM h a JOIN h b ON a.client_id = b.client_id AND b.m = a.m + 1 GROUP BY 1, 2)
SELECT cohort_from, cohort_to, transitions,
  CAST(transitions AS DOUBLE) / SUM(transitions) OVER (PARTITION BY cohort_from) AS probability
FROM moves
