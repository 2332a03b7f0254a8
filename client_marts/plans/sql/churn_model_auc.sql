-- Exact ROC AUC over all positive-negative pairs per sample and model.
WITH d AS (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL AND flag IN (0, 1)),
pos AS (SELECT sample_id, model_id, score FROM d WHERE flag = 1),
neg AS (SELECT sample_id, model_id, score FROM d WHERE flag = 0),
wins AS (SELECT p.sample_id, p.model_id,
           SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
         FROM pos p JOIN neg n ON p.sample_id = n.sample_id AND p.model_id = n.model_id GROUP BY 1, 2),
counts AS (SELECT sample_id, model_id, COUNT(*) FILTER (WHERE flag = 1) AS positives,
             COUNT(*) FILTER (WHERE flag = 0) AS negatives FROM d GROUP BY 1, 2)
SELECT c.sample_id, c.model_id, c.positives, c.negatives,
  CASE WHEN c.positives > 0 AND c.negatives > 0 THEN w.w / (CAST(c.positives AS DOUBLE) * c.negatives) END AS auc
FROM counts c LEFT JOIN wins w ON c.sample_id = w.sample_id AND c.model_id = w.model_id
