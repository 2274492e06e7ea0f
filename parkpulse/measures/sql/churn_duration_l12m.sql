-- The mean is taken to hundredths of a 30.44-day month in whole numbers, so that halves are exact.
WITH totals AS (
    SELECT month_end, sk_location, sum(cancel_days) AS total,
           nullif(count(cancel_days), 0) * 3044 AS divisor, count(DISTINCT sk_ticket) AS tickets
    FROM $trading_months JOIN $park_memberships USING (sk_location)
    WHERE churned AND date_diff('month', ended, month_end) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT month_end, sk_location,
       sign(total) * ((abs(total) * 10000 + divisor // 2) // divisor) / 100
           AS dur_churn_l12m_avg_months,
       total::BIGINT AS dur_churn_l12m_wtavg_days_sum,
       tickets AS dur_churn_l12m_wtavg_member_count
FROM totals
