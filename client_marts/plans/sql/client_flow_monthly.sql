-- Active, new and lost clients for every calendar month of the feed.
WITH cm AS (SELECT DISTINCT client_id, year(reporting_date) * 12 + month(reporting_date) AS m
            FROM client_revenue WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL),
spans AS (SELECT client_id, MIN(m) AS first_m, MAX(m) AS last_m FROM cm GROUP BY client_id),
cal AS (SELECT CAST(d AS DATE) AS reporting_date, year(d) * 12 + month(d) AS m
        FROM (SELECT unnest(generate_series(date_trunc('month', MIN(reporting_date)), date_trunc('month', MAX(reporting_date)), INTERVAL 1 MONTH)) AS d
              FROM client_revenue WHERE reporting_date IS NOT NULL))
SELECT c.reporting_date,
  (SELECT COUNT(*) FROM cm WHERE cm.m = c.m) AS active_clients,
  (SELECT COUNT(*) FROM spans s WHERE s.first_m = c.m) AS new_clients,
  (SELECT COUNT(*) FROM spans s WHERE s.last_m + 1 = c.m) AS lost_clients
FROM cal c
