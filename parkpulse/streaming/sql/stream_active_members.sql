SELECT sk_location,
       count(DISTINCT sk_ticket) AS tickets,
       count(DISTINCT sk_ticket)
           FILTER (joined <= DATE '2026-06-15' AND coalesce(ended > DATE '2026-06-15', true))
           AS members_active
FROM $park_memberships m
WHERE loaded_at = (SELECT max(loaded_at) FROM fact_membership WHERE sk_ticket = m.sk_ticket)
GROUP BY ALL
