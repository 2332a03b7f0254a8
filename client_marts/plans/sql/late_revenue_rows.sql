-- Rows loaded at or after midnight UTC of the next month's first day plus 45 days.
SELECT reporting_date, COUNT(*) AS row_count,
  COUNT(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', reporting_date) + INTERVAL 1 MONTH + INTERVAL 45 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows,
  CAST(SUM(revenue) FILTER (WHERE loaded_at >= CAST(date_trunc('month', reporting_date) + INTERVAL 1 MONTH + INTERVAL 45 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') AS DECIMAL(28,2)) AS late_revenue
FROM client_revenue
WHERE reporting_date IS NOT NULL
GROUP BY reporting_date
