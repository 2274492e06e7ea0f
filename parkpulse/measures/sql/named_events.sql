-- The pass log with event names. park is null outside the reported locations.
SELECT e.sk_ticket, e.sk_date, d.eventtype, l.sk_location_active AS park
FROM fact_pass_event e
JOIN dim_pass_event d ON d.sk_eventtype = e.sk_eventtype
LEFT JOIN $location_map l ON l.sk_location = e.sk_location
