-- Revenue rows with the trimmed, smallest non-null dictionary name of their product.
WITH names AS (
  SELECT product_id, MIN(TRIM(product_name)) AS product_name
  FROM product_dict WHERE product_name IS NOT NULL GROUP BY product_id)
SELECT r.client_id, r.account_id, r.reporting_date, r.product_id, r.revenue, n.product_name
FROM client_revenue r LEFT JOIN names n ON r.product_id = n.product_id
