-- Clients at the last actual CLV month with segments, largest address values and
-- one indicator per product, one row per revenue row.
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
