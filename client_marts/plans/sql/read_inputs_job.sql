-- Row counts of the eight inputs.
SELECT 'client_revenue' AS table_name, COUNT(*) AS row_count FROM client_revenue
UNION ALL SELECT 'product_dict', COUNT(*) FROM product_dict
UNION ALL SELECT 'scores', COUNT(*) FROM scores
UNION ALL SELECT 'segmentation', COUNT(*) FROM segmentation
UNION ALL SELECT 'business_segment', COUNT(*) FROM business_segment
UNION ALL SELECT 'clv_projection', COUNT(*) FROM clv_projection
UNION ALL SELECT 'client_address', COUNT(*) FROM client_address
UNION ALL SELECT 'transition_matrix', COUNT(*) FROM transition_matrix
