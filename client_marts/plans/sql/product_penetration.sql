-- Share of the latest month's active clients holding each product.
WITH r AS (SELECT * FROM client_revenue
           WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue) AND client_id IS NOT NULL)
SELECT product_id, COUNT(DISTINCT client_id) AS clients,
       CAST(COUNT(DISTINCT client_id) AS DOUBLE) / (SELECT COUNT(DISTINCT client_id) FROM r) AS share
FROM r GROUP BY product_id
