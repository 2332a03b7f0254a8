-- Rows, distinct rows and repeats of each of the eight inputs.
WITH counts AS (
  SELECT 'client_revenue' AS table_name, (SELECT COUNT(*) FROM client_revenue) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM client_revenue)) AS distinct_rows
  UNION ALL SELECT 'product_dict', (SELECT COUNT(*) FROM product_dict), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_dict))
  UNION ALL SELECT 'scores', (SELECT COUNT(*) FROM scores), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM scores))
  UNION ALL SELECT 'segmentation', (SELECT COUNT(*) FROM segmentation), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM segmentation))
  UNION ALL SELECT 'business_segment', (SELECT COUNT(*) FROM business_segment), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM business_segment))
  UNION ALL SELECT 'clv_projection', (SELECT COUNT(*) FROM clv_projection), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM clv_projection))
  UNION ALL SELECT 'client_address', (SELECT COUNT(*) FROM client_address), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM client_address))
  UNION ALL SELECT 'transition_matrix', (SELECT COUNT(*) FROM transition_matrix), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM transition_matrix)))
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM counts
