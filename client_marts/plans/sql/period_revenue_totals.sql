-- Exact revenue total per client and month; null keys form their own groups.
SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM client_revenue
GROUP BY client_id, reporting_date
