-- Every product id of the revenue feed, null included, with its row count.
SELECT product_id, COUNT(*) AS row_count FROM client_revenue GROUP BY product_id
