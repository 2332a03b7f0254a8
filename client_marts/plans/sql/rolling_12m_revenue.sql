-- Client revenue over the 12 calendar months ending at each month with a total.
WITH t AS (SELECT client_id, reporting_date, year(reporting_date) * 12 + month(reporting_date) AS m,
                  CAST(SUM(revenue) AS DECIMAL(28,2)) AS total
           FROM client_revenue WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL GROUP BY 1, 2)
SELECT client_id, reporting_date,
  CAST(SUM(total) OVER w AS DECIMAL(28,2)) AS rolling_12m, CAST(COUNT(*) OVER w AS INTEGER) AS months_present
FROM t WINDOW w AS (PARTITION BY client_id ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
