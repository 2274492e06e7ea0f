-- The ordered values whose quantiles approx_tenure_quantiles estimates.
SELECT sk_location, year(ended) AS churn_year, list(cancel_days ORDER BY cancel_days) AS tenures
FROM $park_memberships
WHERE churned AND cancel_days IS NOT NULL
GROUP BY ALL
