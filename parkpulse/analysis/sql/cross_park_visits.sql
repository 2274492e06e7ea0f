WITH homes AS (
    SELECT sk_ticket, first(sk_location ORDER BY loaded_at DESC, sk_location) AS home_park
    FROM $park_memberships
    GROUP BY ALL
), visit_days AS (
    SELECT DISTINCT sk_ticket, park AS visited_park, sk_date
    FROM $named_events
    WHERE eventtype = 'Checked In' AND park IS NOT NULL AND sk_date IS NOT NULL
)
SELECT home_park, visited_park, count(*) AS visits, count(DISTINCT sk_ticket) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY home_park) AS share_of_home_visits
FROM visit_days JOIN homes USING (sk_ticket)
GROUP BY home_park, visited_park
