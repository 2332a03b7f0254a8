-- Clients scored at the sample's latest scoring date with the models that scored them.
WITH s AS (SELECT * FROM scores WHERE sample_id = 1),
r AS (SELECT * FROM s WHERE reporting_date = (SELECT MAX(reporting_date) FROM s))
SELECT client_id, list_sort(list_distinct(list(model_id))) AS models, list_contains(list(model_id), 2) AS has_model_2
FROM r GROUP BY client_id
