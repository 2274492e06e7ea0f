WITH memberships AS (
    SELECT *, status_active = 1 AS flagged,
           joined <= DATE '2026-06-15' AND coalesce(ended > DATE '2026-06-15', true) AS running
    FROM $park_memberships
    WHERE sk_ticket IS NOT NULL
)
SELECT sk_location,
       count(DISTINCT sk_ticket) FILTER (running) AS active_by_dates,
       count(DISTINCT sk_ticket) FILTER (flagged) AS active_by_flag,
       count(DISTINCT sk_ticket) FILTER (running OR flagged) - active_by_flag AS dates_only,
       count(DISTINCT sk_ticket) FILTER (running OR flagged) - active_by_dates AS flag_only
FROM memberships
GROUP BY sk_location
