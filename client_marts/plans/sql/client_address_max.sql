-- Largest state and largest ZIP per client, each taken separately.
SELECT client_id, MAX(state_id) AS state_id, MAX(zip_id) AS zip_id
FROM client_address
GROUP BY client_id
