-- Share of last-12-month revenue earned by the top 1, 10 and 50 percent of clients.
WITH rd AS (SELECT MAX(reporting_date) AS d FROM client_revenue),
c AS (SELECT client_id, SUM(revenue) AS v FROM client_revenue
      WHERE client_id IS NOT NULL
        AND reporting_date >= CAST(date_trunc('month', (SELECT d FROM rd)) - INTERVAL 11 MONTH AS DATE)
        AND reporting_date <= (SELECT d FROM rd)
      GROUP BY client_id HAVING SUM(revenue) IS NOT NULL),
r AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v DESC, client_id) AS pos, COUNT(*) OVER () AS n, SUM(v) OVER () AS total FROM c),
f AS (SELECT unnest([0.01, 0.1, 0.5]) AS top_fraction)
SELECT CAST(f.top_fraction AS DOUBLE) AS top_fraction, CAST(ceil(f.top_fraction * (SELECT COUNT(*) FROM c)) AS BIGINT) AS clients,
  CASE WHEN (SELECT SUM(v) FROM c) <> 0 THEN
    CAST((SELECT SUM(v) FROM r WHERE pos <= ceil(f.top_fraction * r.n)) AS DOUBLE) / CAST((SELECT SUM(v) FROM c) AS DOUBLE) END AS revenue_share
FROM f
