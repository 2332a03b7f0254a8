-- Placeholder state (1..50) and ZIP (1..42999) ids from an md5 hash of the client id.
SELECT client_id,
  CAST(CAST(('0x' || substr(md5('0:state:' || CAST(client_id AS VARCHAR)), 1, 8)) AS BIGINT) % 50 + 1 AS INTEGER) AS state_id,
  CAST(CAST(('0x' || substr(md5('0:zip:' || CAST(client_id AS VARCHAR)), 1, 8)) AS BIGINT) % 42999 + 1 AS INTEGER) AS zip_id
FROM (SELECT DISTINCT client_id FROM clv_projection)
