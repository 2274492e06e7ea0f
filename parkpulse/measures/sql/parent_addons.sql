SELECT last_day(joined) AS month_end, sk_location,
       count(DISTINCT sk_ticket) AS new_members_parent_addons,
       count(DISTINCT sk_ticket) FILTER (minor) AS parent_addons_under18
FROM $addon_sales
GROUP BY ALL
