-- Revenue rows with one indicator per product id of the feed.
SELECT client_id, reporting_date, product_id,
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
FROM client_revenue
