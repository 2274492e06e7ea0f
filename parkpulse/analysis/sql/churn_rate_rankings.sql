WITH exposure AS $churn_exposure, rates AS (
    SELECT e.month_end, sk_location, region,
           sum(recent.leavers)::BIGINT AS churned,
           sum(recent.opening)::BIGINT AS member_months,
           churned / member_months AS churn_rate
    FROM exposure e JOIN exposure recent USING (sk_location) JOIN $park_areas USING (sk_location)
    WHERE date_diff('month', recent.month_end, e.month_end) BETWEEN 0 AND 11
    GROUP BY e.month_end, sk_location, region
)
SELECT *,
       (rank() OVER (PARTITION BY month_end ORDER BY churn_rate))::INTEGER AS company_rank,
       (rank() OVER (PARTITION BY month_end, region ORDER BY churn_rate))::INTEGER AS region_rank
FROM rates
