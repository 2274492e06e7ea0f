-- In whole cents, so that a half is rounded away from zero without a floating-point error.
WITH months AS (
    SELECT month_end, sk_location,
           coalesce(sum(membership_revenue), 0) AS paid,
           coalesce(sum(membership_revenue::DECIMAL(28, 2) * (100 * (day(sk_date_record) - 1))), 0)
               ::HUGEINT AS cent_days,
           sign(cent_days) * ((2 * abs(cent_days) + day(month_end)) // (2 * day(month_end)))
               AS deferred_cents
    FROM $park_revenue
    WHERE recurring IS NOT NULL
    GROUP BY month_end, sk_location
), carried AS (
    SELECT last_day(month_end + 1) AS month_end, sk_location, deferred_cents AS carried_cents
    FROM months
)
SELECT month_end, sk_location,
       (coalesce(carried_cents, 0)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS deferred_opening,
       coalesce(paid, 0)::DECIMAL(28, 2) AS dues_collected,
       (coalesce(deferred_cents, 0)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS deferred_closing,
       (deferred_opening + dues_collected - deferred_closing)::DECIMAL(28, 2) AS dues_earned
FROM months FULL JOIN carried USING (month_end, sk_location)
WHERE month_end <= DATE '2026-05-31'
