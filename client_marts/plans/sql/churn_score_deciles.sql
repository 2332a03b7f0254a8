-- Churn rate and lift per score decile (decile 1 = highest scores) per sample and model.
WITH d AS (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL AND flag IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id, model_id ORDER BY score DESC, client_id, reporting_date) AS p,
             COUNT(*) OVER (PARTITION BY sample_id, model_id) AS n,
             AVG(CAST(flag AS DOUBLE)) OVER (PARTITION BY sample_id, model_id) AS base FROM d)
SELECT sample_id, model_id, CAST(floor(10 * (p - 1) / n) + 1 AS INTEGER) AS decile, COUNT(*) AS rows,
  MIN(score) AS min_score, MAX(score) AS max_score, AVG(CAST(flag AS DOUBLE)) AS churn_rate,
  CASE WHEN ANY_VALUE(base) <> 0 THEN AVG(CAST(flag AS DOUBLE)) / ANY_VALUE(base) END AS lift
FROM r GROUP BY 1, 2, 3
