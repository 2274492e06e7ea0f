WITH visits AS (
    SELECT last_day(sk_date) AS month_end, sk_ticket, count(*) AS days_visited
    FROM $ticket_events
    WHERE eventtype = 'Checked In'
    GROUP BY ALL
)
SELECT month_end, least(coalesce(days_visited, 0), 4)::INTEGER AS visit_days,
       count(*) AS members, count(*) FILTER (leaves) AS left_next_month,
       left_next_month / members AS churn_rate
FROM $member_months LEFT JOIN visits USING (month_end, sk_ticket)
WHERE month_end <= DATE '2026-04-30'
GROUP BY month_end, visit_days
