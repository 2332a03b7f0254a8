-- The newest row per client, sample and model.
SELECT client_id, sample_id, model_id, reporting_date, score, flag FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, sample_id, model_id
    ORDER BY reporting_date DESC, score DESC NULLS LAST, flag DESC NULLS LAST) AS rn
  FROM scores) WHERE rn = 1
