-- Size, mean activity and leading habit of every behavioural cluster.
WITH p AS (SELECT DISTINCT seg_id, cluster_id, client_id, reporting_date FROM segmentation WHERE cluster_id IS NOT NULL),
j AS (SELECT p.*, a.* EXCLUDE (client_id, reporting_date) FROM p
      LEFT JOIN (SELECT DISTINCT * FROM client_activity) a ON a.client_id = p.client_id AND a.reporting_date = p.reporting_date),
c AS (SELECT seg_id, cluster_id, COUNT(*) AS client_months,
        AVG(app_logins) AS avg_app_logins, AVG(card_payments) AS avg_card_payments, AVG(transfers) AS avg_transfers, AVG(cash_withdrawals) AS avg_cash_withdrawals, AVG(branch_visits) AS avg_branch_visits, AVG(complaints) AS avg_complaints, AVG(average_balance) AS avg_balance FROM j GROUP BY 1, 2),
r AS (SELECT seg_id, COUNT(*) AS n, AVG(app_logins) AS app_logins, AVG(branch_visits) AS branch_visits, AVG(card_payments) AS card_payments,
        AVG(cash_withdrawals) AS cash_withdrawals, AVG(transfers) AS transfers FROM j GROUP BY 1),
m AS (
  SELECT seg_id, cluster_id, 'app_logins' AS name, avg_app_logins / NULLIF(app_logins, 0) AS x FROM c JOIN r USING (seg_id)
  UNION ALL SELECT seg_id, cluster_id, 'branch_visits', avg_branch_visits / NULLIF(branch_visits, 0) FROM c JOIN r USING (seg_id)
  UNION ALL SELECT seg_id, cluster_id, 'card_payments', avg_card_payments / NULLIF(card_payments, 0) FROM c JOIN r USING (seg_id)
  UNION ALL SELECT seg_id, cluster_id, 'cash_withdrawals', avg_cash_withdrawals / NULLIF(cash_withdrawals, 0) FROM c JOIN r USING (seg_id)
  UNION ALL SELECT seg_id, cluster_id, 'transfers', avg_transfers / NULLIF(transfers, 0) FROM c JOIN r USING (seg_id)),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seg_id, cluster_id ORDER BY x DESC, name) AS k FROM m WHERE x > 1)
SELECT c.seg_id, c.cluster_id, c.client_months, c.client_months / r.n AS share, avg_app_logins, avg_card_payments, avg_transfers,
  avg_cash_withdrawals, avg_branch_visits, avg_complaints, avg_balance, l.name AS leading_activity
FROM c JOIN r USING (seg_id) LEFT JOIN l ON l.seg_id = c.seg_id AND l.cluster_id = c.cluster_id AND l.k = 1
