-- CLV rows at the last actual month repeated once per revenue row of the client that month.
WITH t0 AS (SELECT MAX(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Historical')
SELECT c.client_id, c.reporting_date, c.micro_segment_id, c.current_clv, r.product_id
FROM clv_projection c
LEFT JOIN client_revenue r ON r.client_id = c.client_id AND r.reporting_date = c.reporting_date
WHERE c.reporting_date = (SELECT d FROM t0)
