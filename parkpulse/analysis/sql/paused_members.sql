SELECT month_end, sk_location,
       count(DISTINCT m.sk_ticket) AS members_active,
       count(DISTINCT m.sk_ticket) FILTER (
           status = 'paused' AND valid_from <= month_end AND coalesce(valid_to > month_end, true)
       ) AS members_paused,
       members_paused / nullif(members_active, 0) AS paused_share
FROM $month_end_members m LEFT JOIN $pass_status_spells s ON s.sk_ticket = m.sk_ticket
WHERE month_end <= DATE '2026-05-31'
GROUP BY month_end, sk_location
