WITH sign_ups AS (
    SELECT sk_booking, sk_ticket,
           last_day(min(sk_date_join) OVER (PARTITION BY sk_booking)) AS cohort_month
    FROM fact_membership
    WHERE sk_booking IS NOT NULL AND sk_ticket IS NOT NULL AND sk_date_join IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT sk_ticket) AS cohort_members FROM sign_ups GROUP BY ALL
), by_age AS (
    SELECT cohort_month,
           greatest(date_diff('month', cohort_month, sk_date_record), 0)::INTEGER AS age_months,
           sum(membership_revenue)::DECIMAL(28, 2) AS dues
    FROM fact_revenue
    JOIN (SELECT DISTINCT sk_booking, cohort_month FROM sign_ups) USING (sk_booking)
    WHERE sk_date_record IS NOT NULL AND membership_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, age_months, cohort_members, dues,
       (sum(dues) OVER (PARTITION BY cohort_month ORDER BY age_months))::DECIMAL(28, 2)
           AS cumulative_dues,
       cumulative_dues::DOUBLE / cohort_members AS cumulative_per_member
FROM by_age JOIN sizes USING (cohort_month)
