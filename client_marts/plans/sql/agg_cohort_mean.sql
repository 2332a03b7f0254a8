-- Mean CLV per delivered cohort over the rows labelled exactly 'Historical'.
SELECT micro_segment_id, AVG(CAST(current_clv AS DOUBLE)) AS mean_clv
FROM clv_projection WHERE observation_type = 'Historical' GROUP BY 1
