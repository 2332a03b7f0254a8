-- Final state of the streamed totals: the client-month totals of the whole feed.
SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM client_revenue
GROUP BY client_id, reporting_date
