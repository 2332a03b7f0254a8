-- The revenue feed with identical rows reduced to one copy.
SELECT DISTINCT client_id, account_id, reporting_date, product_id, revenue, loaded_at FROM client_revenue
