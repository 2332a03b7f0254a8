-- The four anchor dates, each computed on its own.
SELECT
  (SELECT MAX(reporting_date) FROM client_revenue) AS revenue_date,
  (SELECT MAX(reporting_date) FROM scores WHERE sample_id = 1) AS score_date,
  (SELECT MAX(reporting_date) FROM clv_projection WHERE observation_type = 'Historical') AS t0,
  (SELECT MIN(reporting_date) FROM clv_projection WHERE observation_type = 'Future') AS forecast_start
