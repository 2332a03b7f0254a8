-- Clients holding at least 1 percent of all revenue rows, with their exact share.
SELECT client_id, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM client_revenue) AS row_share_estimate
FROM client_revenue WHERE client_id IS NOT NULL
GROUP BY client_id HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM client_revenue)
