-- Rows failing each data-quality check of the revenue feed.
WITH known AS (SELECT DISTINCT product_id FROM product_dict WHERE product_id IS NOT NULL),
r AS (SELECT c.*, k.product_id IS NOT NULL AS known FROM client_revenue c LEFT JOIN known k ON c.product_id = k.product_id),
n AS (SELECT COUNT(*) AS n FROM client_revenue),
copies AS (SELECT COUNT(*) - 1 AS extra FROM client_revenue
           GROUP BY client_id, account_id, reporting_date, product_id, revenue, loaded_at),
checks AS (
  SELECT 'null_client_id' AS check_name, COUNT(*) FILTER (WHERE client_id IS NULL) AS row_count FROM r
  UNION ALL SELECT 'null_reporting_date', COUNT(*) FILTER (WHERE reporting_date IS NULL) FROM r
  UNION ALL SELECT 'not_month_start', COUNT(*) FILTER (WHERE reporting_date IS NOT NULL AND day(reporting_date) <> 1) FROM r
  UNION ALL SELECT 'null_product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM r
  UNION ALL SELECT 'unknown_product', COUNT(*) FILTER (WHERE product_id IS NOT NULL AND NOT known) FROM r
  UNION ALL SELECT 'null_revenue', COUNT(*) FILTER (WHERE revenue IS NULL) FROM r
  UNION ALL SELECT 'negative_revenue', COUNT(*) FILTER (WHERE revenue < 0) FROM r
  UNION ALL SELECT 'repeated_row', COALESCE(SUM(extra), 0) FROM copies)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count, CAST(row_count AS DOUBLE) / (SELECT n FROM n) AS share
FROM checks
