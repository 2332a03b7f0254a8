-- Clients in the growth-flag mart and 3-period growers per CLV cohort at the latest month.
WITH fs AS (SELECT MIN(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Future'),
t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical'),
ss AS (SELECT * FROM segmentation WHERE seg_id = 1),
past AS (
  SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
         cbs.business_segment_id, ss.cluster_id AS behavioral_segment
  FROM clv_projection clv
  LEFT JOIN business_segment cbs ON clv.client_id = cbs.client_id AND clv.reporting_date = cbs.reporting_date
  LEFT JOIN ss ON clv.client_id = ss.client_id AND clv.reporting_date = ss.reporting_date
  WHERE clv.reporting_date < (SELECT d FROM fs)),
cbs2 AS (SELECT DISTINCT client_id, business_segment_id FROM business_segment
         WHERE reporting_date = (SELECT d FROM t0)),
ss2 AS (SELECT DISTINCT client_id, cluster_id FROM ss WHERE reporting_date = (SELECT d FROM t0)),
future AS (
  SELECT clv.client_id, clv.reporting_date, clv.micro_segment_id AS clv_cohort, clv.current_clv AS clv,
         cbs2.business_segment_id, ss2.cluster_id AS behavioral_segment
  FROM clv_projection clv
  LEFT JOIN cbs2 ON clv.client_id = cbs2.client_id
  LEFT JOIN ss2 ON clv.client_id = ss2.client_id
  WHERE clv.reporting_date >= (SELECT d FROM fs)),
timeline AS (SELECT * FROM past UNION SELECT * FROM future),
totals AS (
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
  FROM totals),
flags AS (SELECT client_id, reporting_date, total AS sum_revenue,
  CAST(t3 - p3 > 0 AS INTEGER) AS flag_3m,
  CAST(t6 - p6 > 0 AS INTEGER) AS flag_6m,
  CAST(t9 - p9 > 0 AS INTEGER) AS flag_9m,
  CAST(t12 - p12 > 0 AS INTEGER) AS flag_12m
FROM w
WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue))
SELECT t.clv_cohort, COUNT(DISTINCT g.client_id) AS clients,
       COUNT(DISTINCT CASE WHEN g.flag_3m = 1 THEN g.client_id END) AS growing_3m
FROM flags g JOIN timeline t ON t.client_id = g.client_id AND t.reporting_date = g.reporting_date
GROUP BY t.clv_cohort
