-- Client-months with two or more distinct non-null business segments.
SELECT client_id, reporting_date,
  list_sort(list_distinct(list(business_segment_id) FILTER (WHERE business_segment_id IS NOT NULL))) AS segments,
  COUNT(*) AS row_count
FROM business_segment GROUP BY 1, 2
HAVING COUNT(DISTINCT business_segment_id) >= 2
