-- Forecast-half CLV rows with the distinct segments their client had at the last actual month.
WITH fs AS (SELECT MIN(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Future'),
t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical'),
snap AS (SELECT DISTINCT client_id, business_segment_id FROM business_segment WHERE reporting_date = (SELECT d FROM t0))
SELECT c.*, s.business_segment_id FROM clv_projection c LEFT JOIN snap s ON c.client_id = s.client_id
WHERE c.reporting_date >= (SELECT d FROM fs)
