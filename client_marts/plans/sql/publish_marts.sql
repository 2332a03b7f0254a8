-- Row counts of the nine marts, as read back after publishing.
SELECT 'growth_flags' AS mart, COUNT(*) AS row_count FROM (
    WITH totals AS (
      SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total
      FROM client_revenue WHERE reporting_date IS NOT NULL GROUP BY 1, 2),
    w AS (
      SELECT client_id, reporting_date, total,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS t3,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS p3,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS t6,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) AS p6,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS t9,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 17 PRECEDING AND 9 PRECEDING) AS p9,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS t12,
        SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS p12
      FROM totals)
    SELECT client_id, reporting_date, total AS sum_revenue,
      CAST(t3 - p3 > 0 AS INTEGER) AS flag_3m,
      CAST(t6 - p6 > 0 AS INTEGER) AS flag_6m,
      CAST(t9 - p9 > 0 AS INTEGER) AS flag_9m,
      CAST(t12 - p12 > 0 AS INTEGER) AS flag_12m
    FROM w
    WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)
) AS growth_flags_rows
UNION ALL
SELECT 'cohort_transitions' AS mart, COUNT(*) AS row_count FROM (
    SELECT cohort_from, cohort_to, AVG(CAST(probability_before AS DOUBLE)) AS probability
    FROM transition_matrix
    GROUP BY cohort_from, cohort_to
) AS cohort_transitions_rows
UNION ALL
SELECT 'churn_scores' AS mart, COUNT(*) AS row_count FROM (
    WITH s AS (SELECT * FROM scores WHERE sample_id = 1)
    SELECT client_id, reporting_date, model_id, score AS churn_score
    FROM s
    WHERE model_id = 2
      AND client_id IN (SELECT client_id FROM s WHERE reporting_date = (SELECT MAX(reporting_date) FROM s))
) AS churn_scores_rows
UNION ALL
SELECT 'churn_flags' AS mart, COUNT(*) AS row_count FROM (
    WITH s AS (SELECT * FROM scores WHERE sample_id = 1)
    SELECT client_id, reporting_date, flag AS churn_flag
    FROM s
    WHERE model_id = 2
      AND client_id IN (SELECT client_id FROM s WHERE reporting_date = (SELECT MAX(reporting_date) FROM s))
) AS churn_flags_rows
UNION ALL
SELECT 'product_revenue' AS mart, COUNT(*) AS row_count FROM (
    SELECT client_id, reporting_date, product_id AS product, revenue,
           CAST(revenue * CAST(0.3 AS DECIMAL(1,1)) AS DECIMAL(20,3)) AS profit
    FROM client_revenue
) AS product_revenue_rows
UNION ALL
SELECT 'clv_timeline' AS mart, COUNT(*) AS row_count FROM (
    WITH fs AS (SELECT MIN(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Future'),
    t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical'),
    ss AS (SELECT * FROM segmentation WHERE seg_id = 1),
    past AS (
      SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
             cbs.business_segment_id, ss.cluster_id AS behavioral_segment
      FROM clv_projection clv
      LEFT JOIN business_segment cbs ON clv.client_id = cbs.client_id AND clv.reporting_date = cbs.reporting_date
      LEFT JOIN ss ON clv.client_id = ss.client_id AND clv.reporting_date = ss.reporting_date
      WHERE clv.reporting_date < (SELECT d FROM fs)),
    cbs2 AS (SELECT DISTINCT client_id, business_segment_id FROM business_segment
             WHERE reporting_date = (SELECT d FROM t0)),
    ss2 AS (SELECT DISTINCT client_id, cluster_id FROM ss WHERE reporting_date = (SELECT d FROM t0)),
    future AS (
      SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
             cbs2.business_segment_id, ss2.cluster_id AS behavioral_segment
      FROM clv_projection clv
      LEFT JOIN cbs2 ON clv.client_id = cbs2.client_id
      LEFT JOIN ss2 ON clv.client_id = ss2.client_id
      WHERE clv.reporting_date >= (SELECT d FROM fs)),
    timeline AS (SELECT * FROM past UNION SELECT * FROM future)
    SELECT * FROM timeline
) AS clv_timeline_rows
UNION ALL
SELECT 'client_snapshot' AS mart, COUNT(*) AS row_count FROM (
    WITH t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical'),
    addr AS (SELECT client_id, MAX(state_id) AS state_id, MAX(zip_id) AS zip_id FROM client_address GROUP BY client_id),
    base AS (
      SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
             ss.cluster_id AS behavioral_segment, cbs.business_segment_id,
             a.state_id, a.zip_id
      FROM clv_projection clv
      LEFT JOIN business_segment cbs ON clv.client_id = cbs.client_id AND clv.reporting_date = cbs.reporting_date
      LEFT JOIN (SELECT * FROM segmentation WHERE seg_id = 1) ss
        ON clv.client_id = ss.client_id AND clv.reporting_date = ss.reporting_date
      LEFT JOIN addr a ON a.client_id = clv.client_id
      WHERE clv.reporting_date = (SELECT d FROM t0)),
    expanded AS (
      SELECT b.*, r.product_id FROM base b
      LEFT JOIN client_revenue r ON r.client_id = b.client_id AND r.reporting_date = b.reporting_date)
    SELECT client_id, reporting_date, clv_cohort, clv, behavioral_segment, business_segment_id, state_id, zip_id,
      CAST(product_id IS NOT DISTINCT FROM 1 AS INTEGER) AS product_1,
      CAST(product_id IS NOT DISTINCT FROM 2 AS INTEGER) AS product_2,
      CAST(product_id IS NOT DISTINCT FROM 3 AS INTEGER) AS product_3,
      CAST(product_id IS NOT DISTINCT FROM 4 AS INTEGER) AS product_4,
      CAST(product_id IS NOT DISTINCT FROM 5 AS INTEGER) AS product_5,
      CAST(product_id IS NOT DISTINCT FROM 6 AS INTEGER) AS product_6,
      CAST(product_id IS NOT DISTINCT FROM 7 AS INTEGER) AS product_7,
      CAST(product_id IS NOT DISTINCT FROM 8 AS INTEGER) AS product_8,
      CAST(product_id IS NOT DISTINCT FROM 9 AS INTEGER) AS product_9,
      CAST(product_id IS NOT DISTINCT FROM 10 AS INTEGER) AS product_10,
      CAST(product_id IS NOT DISTINCT FROM 11 AS INTEGER) AS product_11,
      CAST(product_id IS NULL AS INTEGER) AS product_null
    FROM expanded
) AS client_snapshot_rows
UNION ALL
SELECT 'cohort_avg_revenue' AS mart, COUNT(*) AS row_count FROM (
    WITH fs AS (SELECT MIN(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Future'),
    t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical'),
    ss AS (SELECT * FROM segmentation WHERE seg_id = 1),
    past AS (
      SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
             cbs.business_segment_id, ss.cluster_id AS behavioral_segment
      FROM clv_projection clv
      LEFT JOIN business_segment cbs ON clv.client_id = cbs.client_id AND clv.reporting_date = cbs.reporting_date
      LEFT JOIN ss ON clv.client_id = ss.client_id AND clv.reporting_date = ss.reporting_date
      WHERE clv.reporting_date < (SELECT d FROM fs)),
    cbs2 AS (SELECT DISTINCT client_id, business_segment_id FROM business_segment
             WHERE reporting_date = (SELECT d FROM t0)),
    ss2 AS (SELECT DISTINCT client_id, cluster_id FROM ss WHERE reporting_date = (SELECT d FROM t0)),
    future AS (
      SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
             cbs2.business_segment_id, ss2.cluster_id AS behavioral_segment
      FROM clv_projection clv
      LEFT JOIN cbs2 ON clv.client_id = cbs2.client_id
      LEFT JOIN ss2 ON clv.client_id = ss2.client_id
      WHERE clv.reporting_date >= (SELECT d FROM fs)),
    timeline AS (SELECT * FROM past UNION SELECT * FROM future),
    rd AS (SELECT MAX(reporting_date) AS d FROM client_revenue),
    totals AS (SELECT client_id, reporting_date, SUM(revenue) AS total FROM client_revenue GROUP BY 1, 2)
    SELECT AVG(CAST(r.total AS DOUBLE)) AS average_revenue, c.clv_cohort
    FROM timeline c
    LEFT JOIN totals r ON r.client_id = c.client_id AND r.reporting_date = c.reporting_date
    WHERE c.reporting_date BETWEEN CAST((SELECT d FROM rd) - INTERVAL 12 MONTH AS DATE) AND (SELECT d FROM rd)
    GROUP BY c.clv_cohort
) AS cohort_avg_revenue_rows
UNION ALL
SELECT 'cohort_avg_clv' AS mart, COUNT(*) AS row_count FROM (
    WITH fs AS (SELECT MIN(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Future'),
    t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical'),
    ss AS (SELECT * FROM segmentation WHERE seg_id = 1),
    past AS (
      SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
             cbs.business_segment_id, ss.cluster_id AS behavioral_segment
      FROM clv_projection clv
      LEFT JOIN business_segment cbs ON clv.client_id = cbs.client_id AND clv.reporting_date = cbs.reporting_date
      LEFT JOIN ss ON clv.client_id = ss.client_id AND clv.reporting_date = ss.reporting_date
      WHERE clv.reporting_date < (SELECT d FROM fs)),
    cbs2 AS (SELECT DISTINCT client_id, business_segment_id FROM business_segment
             WHERE reporting_date = (SELECT d FROM t0)),
    ss2 AS (SELECT DISTINCT client_id, cluster_id FROM ss WHERE reporting_date = (SELECT d FROM t0)),
    future AS (
      SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
             cbs2.business_segment_id, ss2.cluster_id AS behavioral_segment
      FROM clv_projection clv
      LEFT JOIN cbs2 ON clv.client_id = cbs2.client_id
      LEFT JOIN ss2 ON clv.client_id = ss2.client_id
      WHERE clv.reporting_date >= (SELECT d FROM fs)),
    timeline AS (SELECT * FROM past UNION SELECT * FROM future)
    SELECT clv_cohort, AVG(CAST(clv AS DOUBLE)) AS avg_clv
    FROM timeline
    WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)
    GROUP BY clv_cohort
) AS cohort_avg_clv_rows
