SELECT last_day(joined) AS month_end, sk_location, sk_booking, count(DISTINCT sk_ticket) AS tickets
FROM $park_memberships
WHERE joined IS NOT NULL AND sk_booking IS NOT NULL
GROUP BY ALL
