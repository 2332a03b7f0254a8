-- Quarantined revenue rows with the first reason that applies.
WITH known AS (SELECT DISTINCT product_id FROM product_dict WHERE product_id IS NOT NULL)
SELECT r.client_id, r.account_id, r.reporting_date, r.product_id, r.revenue, r.loaded_at,
  CASE WHEN r.client_id IS NULL THEN 'null_client_id'
       WHEN r.reporting_date IS NULL THEN 'null_reporting_date'
       ELSE 'unknown_product' END AS reason
FROM client_revenue r LEFT JOIN known k ON r.product_id = k.product_id
WHERE r.client_id IS NULL OR r.reporting_date IS NULL OR r.product_id IS NULL OR k.product_id IS NULL
