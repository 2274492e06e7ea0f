SELECT last_day(joined) AS month_end, sk_location,
       count(DISTINCT sk_ticket) AS new_members_total,
       count(DISTINCT sk_ticket) FILTER (NOT online) AS new_members_inpark,
       count(DISTINCT sk_ticket) FILTER (online) AS new_members_online
FROM $park_memberships
WHERE joined IS NOT NULL
GROUP BY ALL
