-- Population stability index of each model's scores against its previous scoring month.
WITH d AS (SELECT DISTINCT * FROM scores WHERE score BETWEEN 0 AND 1),
b AS (SELECT sample_id, model_id, reporting_date, LEAST(CAST(floor(score * 10) AS INTEGER), 9) AS bin FROM d),
tot AS (SELECT sample_id, model_id, reporting_date, COUNT(*) AS total FROM b GROUP BY 1, 2, 3),
dates AS (SELECT *, LAG(reporting_date) OVER (PARTITION BY sample_id, model_id ORDER BY reporting_date) AS prior_date FROM tot),
bins AS (SELECT unnest(range(0, 10)) AS bin),
cnt AS (SELECT sample_id, model_id, reporting_date, bin, COUNT(*) AS n FROM b GROUP BY 1, 2, 3, 4),
share AS (SELECT t.sample_id, t.model_id, t.reporting_date, bins.bin,
            GREATEST(CAST(COALESCE(c.n, 0) AS DOUBLE) / t.total, 0.0001) AS s
          FROM tot t CROSS JOIN bins
          LEFT JOIN cnt c ON c.sample_id = t.sample_id AND c.model_id = t.model_id AND c.reporting_date = t.reporting_date AND c.bin = bins.bin)
SELECT d.sample_id, d.model_id, d.reporting_date, d.prior_date, SUM((p.s - q.s) * ln(p.s / q.s)) AS psi
FROM dates d
JOIN share p ON p.sample_id = d.sample_id AND p.model_id = d.model_id AND p.reporting_date = d.reporting_date
JOIN share q ON q.sample_id = d.sample_id AND q.model_id = d.model_id AND q.reporting_date = d.prior_date AND q.bin = p.bin
WHERE d.prior_date IS NOT NULL
GROUP BY 1, 2, 3, 4
