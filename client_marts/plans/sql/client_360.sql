-- One profile row per client scored at the sample's latest date.
WITH s AS (SELECT * FROM scores WHERE sample_id = 1),
sd AS (SELECT MAX(reporting_date) AS d FROM s),
cur AS (SELECT DISTINCT client_id FROM s WHERE reporting_date = (SELECT d FROM sd)),
sc AS (SELECT client_id,
         MAX(score) FILTER (WHERE model_id = 1) AS score_m1,
         MAX(score) FILTER (WHERE model_id = 2) AS score_m2,
         MAX(score) FILTER (WHERE model_id = 3) AS score_m3
       FROM s WHERE reporting_date = (SELECT d FROM sd) GROUP BY 1),
seg AS (SELECT client_id, list_sort(list_distinct(list(business_segment_id))) AS segments FROM business_segment
        WHERE business_segment_id IS NOT NULL AND reporting_date = (SELECT d FROM sd) GROUP BY 1),
t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical'),
v AS (SELECT DISTINCT client_id, current_clv, micro_segment_id FROM clv_projection
      WHERE observation_type = 'Historical' AND reporting_date = (SELECT d FROM t0)),
rd AS (SELECT MAX(reporting_date) AS d FROM client_revenue),
r AS (SELECT client_id, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue_12m FROM client_revenue
      WHERE client_id IS NOT NULL
        AND reporting_date >= CAST(date_trunc('month', (SELECT d FROM rd)) - INTERVAL 11 MONTH AS DATE)
        AND reporting_date <= (SELECT d FROM rd)
      GROUP BY 1)
SELECT c.client_id, sc.score_m1, sc.score_m2, sc.score_m3, COALESCE(seg.segments, []) AS segments,
  v.current_clv AS clv, v.micro_segment_id AS clv_cohort, r.revenue_12m
FROM cur c LEFT JOIN sc USING (client_id) LEFT JOIN seg USING (client_id) LEFT JOIN v USING (client_id)
LEFT JOIN r USING (client_id)
