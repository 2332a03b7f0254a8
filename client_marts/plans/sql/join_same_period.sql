-- CLV rows with the business segments of the same client and month.
SELECT c.*, b.business_segment_id FROM clv_projection c
LEFT JOIN business_segment b ON c.client_id = b.client_id AND c.reporting_date = b.reporting_date
