WITH tickets AS (
    SELECT sk_location, min(joined) AS joined, bool_or(churned) AS churned,
           CASE WHEN count(ended) = count(*) THEN max(ended) END AS ended
    FROM $park_memberships
    WHERE sk_ticket IS NOT NULL AND sk_date_join IS NOT NULL
    GROUP BY sk_location, sk_ticket
), cases AS (
    SELECT sk_location, least(date_diff('month', joined, month_end), 12) AS age,
           coalesce(churned AND date_diff('month', month_end, ended) = 1, false)::INTEGER AS leaves
    FROM tickets JOIN $complete_months ON joined <= month_end AND coalesce(ended > month_end, true)
    WHERE month_end BETWEEN DATE '2025-05-31' AND DATE '2026-04-30'
)
SELECT sk_location,
       count(*) AS member_months,
       sum(leaves)::BIGINT AS leavers,
       fsum(usual) AS expected_leavers,
       leavers / nullif(expected_leavers, 0) AS churn_ratio,
       (leavers - expected_leavers) / nullif(sqrt(fsum(usual * (1 - usual))), 0) AS z_score
FROM cases JOIN (SELECT age, avg(leaves) AS usual FROM cases GROUP BY age) USING (age)
GROUP BY sk_location
