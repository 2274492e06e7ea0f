WITH figures AS MATERIALIZED (
    SELECT * FROM $trading_months
    LEFT JOIN $new_members USING (month_end, sk_location)
    LEFT JOIN $churn_by_reason USING (month_end, sk_location)
    WHERE month_end <= DATE '2026-05-31'
), series AS (
    SELECT month_end, sk_location, 'new_members_total' AS measure,
           coalesce(new_members_total, 0) AS observed
    FROM figures
    UNION ALL SELECT month_end, sk_location, 'churn_total', coalesce(churn_total, 0) FROM figures
), trends AS (
    SELECT a.*, CASE WHEN count(*) = 13 THEN
               sum(b.observed / if(abs(datediff('month', a.month_end, b.month_end)) = 6, 24, 12))
           END AS trend
    FROM series a JOIN series b USING (sk_location, measure)
    WHERE abs(datediff('month', a.month_end, b.month_end)) <= 6
    GROUP BY ALL
), season AS (
    SELECT measure, month,
           CASE WHEN count(*) OVER whole = 12 THEN ratio / nullif(avg(ratio) OVER whole, 0)
           END AS seasonal_index
    FROM (
        SELECT measure, month(month_end) AS month, sum(observed) / sum(trend) AS ratio
        FROM trends WHERE trend > 0 GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY measure)
)
SELECT t.*, seasonal_index, observed / nullif(seasonal_index, 0) AS adjusted
FROM trends t LEFT JOIN season s ON s.measure = t.measure AND s.month = month(t.month_end)
