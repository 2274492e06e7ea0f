WITH days AS (
    SELECT e.sk_location, sk_date, eventtype,
           count(*) FILTER (joined <= sk_date) AS begun,
           count(*) FILTER (joined <= sk_date AND coalesce(ended > sk_date, true)) AS running
    FROM $park_events e LEFT JOIN $classified_memberships m ON m.sk_ticket = e.sk_ticket
    WHERE eventtype IN ('Checked In', 'Paid')
    GROUP BY e.sk_ticket, e.sk_location, sk_date, eventtype
)
SELECT last_day(sk_date) AS month_end, sk_location, eventtype,
       count(*) AS ticket_days,
       count(*) FILTER (begun > 0 AND running = 0) AS after_end,
       count(*) FILTER (begun = 0) AS without_join
FROM days
GROUP BY ALL
