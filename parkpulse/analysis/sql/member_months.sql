SELECT month_end, sk_ticket,
       bool_or(churned AND last_day(ended) = last_day(month_end + 1)) AS leaves
FROM $complete_months
JOIN $classified_memberships ON joined <= month_end AND coalesce(ended > month_end, true)
WHERE sk_ticket IS NOT NULL
GROUP BY ALL
