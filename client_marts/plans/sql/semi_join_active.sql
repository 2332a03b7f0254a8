-- Sample-1 score history of the clients scored at the sample's latest date.
WITH s AS (SELECT * FROM scores WHERE sample_id = 1)
SELECT * FROM s WHERE client_id IN (SELECT client_id FROM s WHERE reporting_date = (SELECT MAX(reporting_date) FROM s))
