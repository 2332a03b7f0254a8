-- CLV rows labelled exactly 'Historical' or 'Future', tagged with their half.
SELECT *, 'actual' AS half FROM clv_projection WHERE observation_type = 'Historical'
UNION ALL
SELECT *, 'forecast' AS half FROM clv_projection WHERE observation_type = 'Future'
