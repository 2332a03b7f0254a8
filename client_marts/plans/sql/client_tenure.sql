-- First and last month, active months, span and lifetime revenue per client.
SELECT client_id, MIN(reporting_date) AS first_date, MAX(reporting_date) AS last_date,
  CAST(COUNT(DISTINCT reporting_date) AS INTEGER) AS active_months,
  CAST((year(MAX(reporting_date)) * 12 + month(MAX(reporting_date))) - (year(MIN(reporting_date)) * 12 + month(MIN(reporting_date))) + 1 AS INTEGER) AS span_months,
  CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM client_revenue WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL
GROUP BY client_id
