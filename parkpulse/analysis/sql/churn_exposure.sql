SELECT month_end, sk_location, members_active AS opening, coalesce(churn_total, 0) AS leavers
FROM (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM $active_members)
LEFT JOIN $churn_by_reason USING (month_end, sk_location)
WHERE members_active > 0 AND month_end <= DATE '2026-05-31'
