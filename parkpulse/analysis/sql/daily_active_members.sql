SELECT trading_day, sk_location,
       count(DISTINCT sk_ticket)
           FILTER (joined <= trading_day AND coalesce(ended > trading_day, true)) AS members_active,
       members_active - count(DISTINCT sk_ticket)
           FILTER (joined <= trading_day - 7 AND coalesce(ended > trading_day - 7, true))
           AS change_7d
FROM (SELECT DISTINCT sk_date_record AS trading_day, sk_location FROM $park_revenue)
LEFT JOIN $park_memberships USING (sk_location)
GROUP BY trading_day, sk_location
