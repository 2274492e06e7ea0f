WITH days AS (
    SELECT sk_ticket, sk_date AS valid_from,
           CASE WHEN list(eventtype) && ['Cancelled', 'Lapsed', 'Upgraded'] THEN 'ended'
                WHEN list(eventtype) && ['Joined', 'Reactivated'] THEN 'active'
                WHEN list(eventtype) && ['Paused'] THEN 'paused' END AS status
    FROM $ticket_events
    GROUP BY sk_ticket, sk_date
    HAVING status IS NOT NULL
), changes AS (
    SELECT * FROM days
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY sk_ticket ORDER BY valid_from)
)
SELECT sk_ticket, valid_from,
       (SELECT min(later.valid_from) FROM changes later
        WHERE later.sk_ticket = c.sk_ticket AND later.valid_from > c.valid_from) AS valid_to,
       status
FROM changes c
