-- Client-month totals over the rows loaded by 2024-07-15 00:00 UTC.
SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM client_revenue
WHERE loaded_at <= TIMESTAMPTZ '2024-07-15 00:00:00+00'
GROUP BY client_id, reporting_date
