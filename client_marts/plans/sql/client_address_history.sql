-- Address validity intervals: one row per client and distinct update time.
WITH c AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, updated_at ORDER BY state_id DESC NULLS LAST,
    zip_id DESC NULLS LAST, address_line DESC NULLS LAST) AS rn FROM client_address) WHERE rn = 1)
SELECT client_id, state_id, zip_id, address_line, updated_at AS valid_from,
  LEAD(updated_at) OVER (PARTITION BY client_id ORDER BY updated_at) AS valid_to,
  LEAD(updated_at) OVER (PARTITION BY client_id ORDER BY updated_at) IS NULL AS is_current
FROM c
