-- Pass events with a ticket and a day, by the park at which they happened.
SELECT e.sk_ticket, e.sk_date, k.eventtype, l.sk_location_active AS sk_location
FROM fact_pass_event e
JOIN dim_pass_event k ON k.sk_eventtype = e.sk_eventtype
JOIN $location_map l ON l.sk_location = e.sk_location
WHERE e.sk_ticket IS NOT NULL AND e.sk_date IS NOT NULL
