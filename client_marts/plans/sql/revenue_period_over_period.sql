-- Trailing and previous row-frame sums with growth flags at every client-month.
WITH totals AS (
  SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
  FROM client_revenue WHERE reporting_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT client_id, reporting_date, total_revenue,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_3,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS previous_3,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS trailing_6,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) AS previous_6,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS trailing_9,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 17 PRECEDING AND 9 PRECEDING) AS previous_9,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12,
    SUM(total_revenue) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS previous_12
  FROM totals)
SELECT client_id, reporting_date, total_revenue,
  trailing_3, previous_3, CAST(trailing_3 - previous_3 > 0 AS INTEGER) AS flag_3,
  trailing_6, previous_6, CAST(trailing_6 - previous_6 > 0 AS INTEGER) AS flag_6,
  trailing_9, previous_9, CAST(trailing_9 - previous_9 > 0 AS INTEGER) AS flag_9,
  trailing_12, previous_12, CAST(trailing_12 - previous_12 > 0 AS INTEGER) AS flag_12
FROM w
