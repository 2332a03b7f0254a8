-- Revenue rows from the latest month minus 12 months to it, both ends included.
WITH rd AS (SELECT MAX(reporting_date) AS d FROM client_revenue)
SELECT * FROM client_revenue
WHERE reporting_date BETWEEN CAST((SELECT d FROM rd) - INTERVAL 12 MONTH AS DATE) AND (SELECT d FROM rd)
