-- Clients holding each pair of products together in the latest month.
WITH h AS (SELECT DISTINCT client_id, product_id FROM client_revenue
           WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)
             AND client_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS clients
FROM h a JOIN h b ON a.client_id = b.client_id AND a.product_id < b.product_id
GROUP BY 1, 2
