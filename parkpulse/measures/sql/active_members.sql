SELECT month_end, sk_location, count(DISTINCT sk_ticket) AS members_active
FROM $month_end_members
GROUP BY ALL
