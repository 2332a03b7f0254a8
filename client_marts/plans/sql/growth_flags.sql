-- Growth flags at the latest revenue month: the four horizons as row frames over
-- the client-month totals, filtered to the latest month after the windows.
WITH totals AS (
  SELECT client_id, reporting_date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total
  FROM client_revenue WHERE reporting_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT client_id, reporting_date, total,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS t3,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS p3,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS t6,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) AS p6,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS t9,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 17 PRECEDING AND 9 PRECEDING) AS p9,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS t12,
    SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS p12
  FROM totals)
SELECT client_id, reporting_date, total AS sum_revenue,
  CAST(t3 - p3 > 0 AS INTEGER) AS flag_3m,
  CAST(t6 - p6 > 0 AS INTEGER) AS flag_6m,
  CAST(t9 - p9 > 0 AS INTEGER) AS flag_9m,
  CAST(t12 - p12 > 0 AS INTEGER) AS flag_12m
FROM w
WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)
