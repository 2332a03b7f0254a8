-- CLV rows before, and on or after, the first month labelled exactly 'Future'.
WITH fs AS (SELECT MIN(reporting_date) AS d FROM clv_projection WHERE observation_type = 'Future')
SELECT *, 'before' AS half FROM clv_projection WHERE reporting_date < (SELECT d FROM fs)
UNION ALL
SELECT *, 'after' AS half FROM clv_projection WHERE reporting_date >= (SELECT d FROM fs)
