-- CLV rows dated at the last month labelled exactly 'Historical'.
SELECT * FROM clv_projection
WHERE reporting_date = (SELECT MAX(reporting_date) FROM clv_projection WHERE observation_type = 'Historical')
