-- Revenue known in mid-June and in mid-July 2024, and the cause of every row that only the later run knows.
WITH k AS (
  SELECT *, loaded_at <= TIMESTAMPTZ '2024-06-15 00:00:00+00' AS earlier, COALESCE(revenue, 0) AS amount,
    ROW_NUMBER() OVER (PARTITION BY client_id, account_id, reporting_date, product_id, revenue, loaded_at) AS copy
  FROM client_revenue WHERE loaded_at <= TIMESTAMPTZ '2024-07-15 00:00:00+00'),
c AS (
  SELECT *, CASE WHEN earlier THEN 'earlier' WHEN copy > 1 THEN 'repeated'
    WHEN MAX(earlier) OVER (PARTITION BY account_id, reporting_date) THEN 'restated' ELSE 'new' END AS cause FROM k)
SELECT reporting_date,
  CAST(SUM(CASE WHEN cause = 'earlier' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS revenue_earlier,
  CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue_later,
  CAST(SUM(CASE WHEN cause = 'new' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS new_revenue,
  CAST(SUM(CASE WHEN cause = 'restated' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS restated_revenue,
  CAST(SUM(CASE WHEN cause = 'repeated' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS repeated_revenue
FROM c GROUP BY 1
