SELECT DISTINCT sk_ticket, sk_date, eventtype
FROM $named_events
WHERE sk_ticket IS NOT NULL AND sk_date IS NOT NULL
