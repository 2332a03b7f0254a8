-- Every revenue row with its own product id and a flat 30 percent profit.
SELECT client_id, reporting_date, product_id AS product, revenue,
       CAST(revenue * CAST(0.3 AS DECIMAL(1,1)) AS DECIMAL(20,3)) AS profit
FROM client_revenue
