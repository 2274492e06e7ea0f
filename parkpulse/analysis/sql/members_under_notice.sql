SELECT month_end, sk_location,
       count(DISTINCT sk_ticket) AS members_active,
       count(DISTINCT sk_ticket) FILTER (
           sk_date_cancel <= month_end AND ended < DATE '2099-12-31' AND NOT upgraded
       ) AS under_notice,
       under_notice / nullif(members_active, 0) AS notice_share
FROM $trading_months JOIN $park_memberships USING (sk_location)
WHERE joined <= month_end AND coalesce(ended > month_end, true) AND month_end <= DATE '2026-05-31'
GROUP BY month_end, sk_location
