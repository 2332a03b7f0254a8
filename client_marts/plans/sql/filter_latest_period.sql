-- Revenue rows at the feed's latest month.
SELECT * FROM client_revenue WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)
