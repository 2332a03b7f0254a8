-- Cross-tabulation of the single clusters runs 1 and 2 give the same client-months.
WITH one AS (SELECT client_id, reporting_date, seg_id, MIN(cluster_id) AS c FROM segmentation
             WHERE cluster_id IS NOT NULL AND seg_id IN (1, 2)
             GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT cluster_id) = 1),
p AS (SELECT a.c AS cluster_a, b.c AS cluster_b FROM one a JOIN one b
      ON a.client_id = b.client_id AND a.reporting_date = b.reporting_date AND a.seg_id = 1 AND b.seg_id = 2)
SELECT cluster_a, cluster_b, COUNT(*) AS client_dates, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM p) AS share
FROM p GROUP BY 1, 2
