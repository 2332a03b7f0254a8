-- Pearson correlation of model 1 and model 2 scores on the same client-months.
WITH d AS (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL),
p AS (SELECT a.sample_id, a.reporting_date, a.score AS s1, b.score AS s2
      FROM d a JOIN d b ON a.sample_id = b.sample_id AND a.reporting_date = b.reporting_date
        AND a.client_id = b.client_id AND a.model_id = 1 AND b.model_id = 2)
SELECT sample_id, reporting_date, COUNT(*) AS clients,
  CASE WHEN COUNT(*) >= 2 AND var_pop(s1) > 0 AND var_pop(s2) > 0 THEN corr(s1, s2) END AS correlation
FROM p GROUP BY 1, 2
