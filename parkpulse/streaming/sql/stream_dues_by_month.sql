WITH progress AS (
    SELECT month_end, sk_location, max(sk_date_record) AS through_day
    FROM $park_revenue
    WHERE recurring IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM $recurring_and_new_dues JOIN progress USING (month_end, sk_location)
