WITH joiners AS (
    SELECT last_day(sk_date_join) AS month_end, sk_location, sk_ticket, min(sk_date_join) AS joined
    FROM $park_memberships
    WHERE sk_ticket IS NOT NULL AND sk_date_join BETWEEN DATE '2023-01-01' AND DATE '2026-05-31'
    GROUP BY ALL
), waits AS (
    SELECT month_end, j.sk_location, j.sk_ticket, min(sk_date - joined) AS waited
    FROM joiners j
    LEFT JOIN (SELECT * FROM $ticket_events WHERE eventtype = 'Checked In') v
        ON v.sk_ticket = j.sk_ticket AND sk_date BETWEEN joined AND DATE '2026-06-15'
    GROUP BY ALL
)
SELECT month_end, sk_location, count(*) AS joiners,
       CASE WHEN month_end + 7 <= DATE '2026-06-15'
           THEN count(*) FILTER (waited <= 7) END AS visited_in_first_week,
       CASE WHEN month_end + 33 <= DATE '2026-06-15'
           THEN count(*) FILTER (waited <= 33) END AS visited_in_first_cycle,
       CASE WHEN month_end + 33 <= DATE '2026-06-15'
           THEN count(*) FILTER (waited IS NULL) END AS never_visited
FROM waits
GROUP BY month_end, sk_location
