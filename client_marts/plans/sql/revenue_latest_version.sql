-- The latest version of each account-month: greatest load time, then revenue,
-- client and product, nulls lowest.
WITH d AS (SELECT DISTINCT * FROM client_revenue),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, reporting_date
    ORDER BY loaded_at DESC NULLS LAST, revenue DESC NULLS LAST, client_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn,
    COUNT(DISTINCT loaded_at) OVER (PARTITION BY account_id, reporting_date) AS versions
  FROM d)
SELECT account_id, reporting_date, client_id, product_id, revenue, loaded_at, versions FROM ranked WHERE rn = 1
