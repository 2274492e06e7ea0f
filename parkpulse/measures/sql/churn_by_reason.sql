SELECT last_day(ended) AS month_end, sk_location,
       count(*) FILTER (NOT involuntary) AS churn_voluntary,
       count(*) FILTER (involuntary) AS churn_involuntary,
       count(DISTINCT sk_ticket) AS churn_total
FROM $park_memberships
WHERE churned
GROUP BY ALL
