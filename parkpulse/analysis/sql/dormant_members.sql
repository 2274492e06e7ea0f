WITH members AS (
    SELECT sk_location, sk_ticket, min(joined) AS joined_on
    FROM $park_memberships
    WHERE sk_ticket IS NOT NULL
      AND joined <= DATE '2026-06-15' AND coalesce(ended > DATE '2026-06-15', true)
    GROUP BY ALL
)
SELECT m.*, max(sk_date) AS last_visit,
       (DATE '2026-06-15' - coalesce(last_visit, joined_on))::INTEGER AS idle_days
FROM members m
LEFT JOIN $ticket_events e ON e.sk_ticket = m.sk_ticket AND eventtype = 'Checked In'
                          AND sk_date BETWEEN joined_on AND DATE '2026-06-15'
GROUP BY sk_location, m.sk_ticket, joined_on
HAVING idle_days >= 60
