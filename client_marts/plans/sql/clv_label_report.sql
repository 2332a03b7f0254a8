-- Every stored CLV label with counts, date range and whether it is an exact label.
SELECT observation_type, COUNT(*) AS row_count, MIN(reporting_date) AS first_date, MAX(reporting_date) AS last_date,
  COALESCE(observation_type IN ('Historical', 'Future'), false) AS exact
FROM clv_projection GROUP BY 1
