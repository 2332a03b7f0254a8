-- Share of growing clients per business segment and horizon at the latest revenue month.
WITH totals AS (
  SELECT client_id, reporting_date, SUM(revenue) AS total
  FROM client_revenue WHERE reporting_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT client_id, reporting_date,
    CAST(SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
       - SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) > 0 AS INTEGER) AS f3,
    CAST(SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
       - SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) > 0 AS INTEGER) AS f6,
    CAST(SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)
       - SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 17 PRECEDING AND 9 PRECEDING) > 0 AS INTEGER) AS f9,
    CAST(SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
       - SUM(total) OVER (PARTITION BY client_id ORDER BY reporting_date ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) > 0 AS INTEGER) AS f12
  FROM totals),
flags AS (SELECT * FROM w WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)),
segs AS (SELECT DISTINCT client_id, business_segment_id FROM business_segment
         WHERE business_segment_id IS NOT NULL AND reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)),
j AS (SELECT s.business_segment_id, f.* FROM flags f LEFT JOIN segs s ON f.client_id = s.client_id),
l AS (SELECT business_segment_id, 3 AS horizon, f3 AS flag FROM j UNION ALL SELECT business_segment_id, 6, f6 FROM j
      UNION ALL SELECT business_segment_id, 9, f9 FROM j UNION ALL SELECT business_segment_id, 12, f12 FROM j)
SELECT business_segment_id, horizon, COUNT(*) AS clients, COUNT(*) FILTER (WHERE flag = 1) AS growing,
  COUNT(*) FILTER (WHERE flag = 0) AS not_growing, COUNT(*) FILTER (WHERE flag IS NULL) AS unknown,
  CASE WHEN COUNT(*) FILTER (WHERE flag IN (0, 1)) > 0
       THEN CAST(COUNT(*) FILTER (WHERE flag = 1) AS DOUBLE) / COUNT(*) FILTER (WHERE flag IN (0, 1)) END AS growth_share
FROM l GROUP BY 1, 2
