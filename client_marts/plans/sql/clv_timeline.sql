-- CLV timeline: same-month segments before the first forecast month, the
-- segments at the last actual month from then on, both halves united.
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
timeline AS (SELECT * FROM past UNION SELECT * FROM future)
SELECT * FROM timeline
