-- Months in which a client's single segment differs from its previous single-segment month.
WITH m AS (SELECT client_id, reporting_date, MIN(business_segment_id) AS s
           FROM business_segment WHERE business_segment_id IS NOT NULL
           GROUP BY 1, 2 HAVING COUNT(DISTINCT business_segment_id) = 1),
l AS (SELECT *, LAG(s) OVER (PARTITION BY client_id ORDER BY reporting_date) AS prev FROM m)
SELECT client_id, reporting_date, prev AS from_segment, s AS to_segment FROM l WHERE prev IS NOT NULL AND prev <> s
