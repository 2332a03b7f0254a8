-- Business-segment rows without identical repeats.
SELECT DISTINCT * FROM business_segment
