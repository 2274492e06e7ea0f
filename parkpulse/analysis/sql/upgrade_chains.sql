WITH RECURSIVE tickets AS $ticket_records, links AS $successions, walk AS (
    SELECT sk_ticket, start, sk_ticket AS reached, 0 AS steps FROM tickets
    UNION ALL
    SELECT walk.sk_ticket, walk.start, next_ticket, steps + 1
    FROM walk JOIN links ON links.sk_ticket = walk.reached
), ends AS (
    SELECT sk_ticket, start, arg_max(reached, steps) AS final_ticket, max(steps) AS upgrades_ahead
    FROM walk
    GROUP BY ALL
)
SELECT * EXCLUDE (start), min(start) OVER (PARTITION BY final_ticket) AS chain_joined_on
FROM ends
