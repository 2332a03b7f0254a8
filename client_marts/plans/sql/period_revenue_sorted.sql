-- Client-month totals in client and date order, nulls first.
SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM client_revenue
GROUP BY client_id, reporting_date
ORDER BY client_id ASC NULLS FIRST, reporting_date ASC NULLS FIRST
