-- Revenue, profit, clients and rows per product and month.
SELECT product_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(revenue) * 0.3 AS DECIMAL(30,3)) AS profit,
       COUNT(DISTINCT client_id) AS clients, COUNT(*) AS row_count
FROM client_revenue GROUP BY product_id, reporting_date
