SELECT last_day(sk_date) AS month_end, park AS sk_location,
       count(DISTINCT sk_ticket) AS members_reactivated
FROM $named_events
WHERE eventtype = 'Reactivated' AND sk_date IS NOT NULL AND park IS NOT NULL
GROUP BY ALL
