WITH visits AS (
    SELECT sk_ticket, sk_date,
           sk_date - lag(sk_date) OVER (PARTITION BY sk_ticket ORDER BY sk_date) > 30 AS after_gap
    FROM $ticket_events
    WHERE eventtype = 'Checked In'
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sk_ticket ORDER BY sk_date) AS streak
    FROM visits
)
SELECT sk_ticket, min(sk_date) AS first_visit, max(sk_date) AS last_visit, count(*) AS visit_days
FROM numbered
GROUP BY sk_ticket, streak
