-- Share of each first-revenue-month cohort active exactly k months later.
WITH cm AS (SELECT DISTINCT client_id, year(reporting_date) * 12 + month(reporting_date) AS m
            FROM client_revenue WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL),
firsts AS (SELECT client_id, MIN(m) AS cohort_m FROM cm GROUP BY client_id),
sizes AS (SELECT cohort_m, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_m),
last AS (SELECT MAX(year(reporting_date) * 12 + month(reporting_date)) AS lm FROM client_revenue),
grid AS (SELECT s.cohort_m, s.cohort_size, unnest(range(0, (SELECT lm FROM last) - s.cohort_m + 1)) AS k FROM sizes s),
ret AS (SELECT f.cohort_m, cm.m - f.cohort_m AS k, COUNT(*) AS retained FROM cm JOIN firsts f USING (client_id) GROUP BY 1, 2)
SELECT make_date(CAST((g.cohort_m - 1) // 12 AS BIGINT), CAST((g.cohort_m - 1) % 12 + 1 AS BIGINT), 1) AS cohort_month,
  CAST(g.k AS INTEGER) AS months_since, g.cohort_size, COALESCE(r.retained, 0) AS retained,
  CAST(COALESCE(r.retained, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN ret r ON r.cohort_m = g.cohort_m AND r.k = g.k
