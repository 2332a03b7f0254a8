-- The hundred clients with the most revenue over the 12 months ending at the latest month.
WITH rd AS (SELECT MAX(reporting_date) AS d FROM client_revenue),
c AS (SELECT client_id, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue_12m FROM client_revenue
      WHERE client_id IS NOT NULL
        AND reporting_date >= CAST(date_trunc('month', (SELECT d FROM rd)) - INTERVAL 11 MONTH AS DATE)
        AND reporting_date <= (SELECT d FROM rd)
      GROUP BY client_id HAVING SUM(revenue) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue_12m DESC, client_id ASC) AS INTEGER) AS rank, client_id, revenue_12m
FROM c ORDER BY revenue_12m DESC, client_id ASC LIMIT 100
