-- Stored churn flags of the clients present at the sample's latest scoring date.
WITH s AS (SELECT * FROM scores WHERE sample_id = 1)
SELECT client_id, reporting_date, flag AS churn_flag
FROM s
WHERE model_id = 2
  AND client_id IN (SELECT client_id FROM s WHERE reporting_date = (SELECT MAX(reporting_date) FROM s))
