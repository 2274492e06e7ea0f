SELECT last_day(sk_date_upgrade) AS month_end, sk_location,
       count(DISTINCT sk_ticket) AS upgrades_total
FROM $park_memberships
WHERE upgraded AND sk_date_upgrade IS NOT NULL
GROUP BY ALL
