-- Each client's most recently updated address row; ties go to larger values, nulls lowest.
SELECT client_id, state_id, zip_id, address_line, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY updated_at DESC NULLS LAST, state_id DESC NULLS LAST,
    zip_id DESC NULLS LAST, address_line DESC NULLS LAST) AS rn FROM client_address) WHERE rn = 1
