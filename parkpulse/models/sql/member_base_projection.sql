WITH RECURSIVE tickets AS (
    SELECT sk_location, min(joined) AS start, coalesce(max(ended), DATE 'infinity') AS stop
    FROM $park_memberships
    WHERE sk_ticket IS NOT NULL
    GROUP BY sk_location, sk_ticket
), cases AS (
    SELECT sk_location, month_end, least(date_diff('month', start, month_end), 12) AS age,
           stop > last_day(month_end + 1) AS stays
    FROM tickets JOIN $complete_months ON start <= month_end AND stop > month_end
    WHERE month_end >= DATE '2025-05-31'
), rates AS (
    SELECT age, avg(stays::INTEGER) AS keep
    FROM cases
    WHERE month_end < DATE '2026-05-31'
    GROUP BY ALL
), parks AS (
    SELECT sk_location, count(*) FILTER (age = 0 AND month_end > DATE '2025-05-31') / 12 AS intake
    FROM (SELECT DISTINCT sk_location FROM tickets) LEFT JOIN cases USING (sk_location)
    GROUP BY ALL
), stock AS (
    SELECT sk_location, 0 AS months_ahead, age, count(*)::DOUBLE AS members
    FROM cases
    WHERE month_end = DATE '2026-05-31'
    GROUP BY ALL
    UNION ALL
    SELECT sk_location, unnest(range(1, 13)), 0, intake FROM parks
), aged AS (
    SELECT * FROM stock
    UNION ALL
    SELECT sk_location, months_ahead + 1, least(age + 1, 12), members * coalesce(keep, 1)
    FROM aged LEFT JOIN rates USING (age)
    WHERE months_ahead < 12
)
SELECT sk_location, months_ahead::INTEGER AS months_ahead, sum(members) AS projected_active
FROM aged
WHERE months_ahead > 0
GROUP BY ALL
