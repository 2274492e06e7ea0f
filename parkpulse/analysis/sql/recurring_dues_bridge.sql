WITH billed AS (
    SELECT month_end, sk_location, [sk_booking] AS booking,
           coalesce(sum(membership_revenue), 0) AS dues
    FROM $park_revenue
    WHERE recurring
    GROUP BY ALL
), carried AS (
    SELECT last_day(month_end + 1) AS month_end, sk_location, booking, dues AS earlier FROM billed
), totals AS (
    SELECT month_end, sk_location,
           sum(earlier) AS opening_dues,
           sum(dues) FILTER (earlier IS NULL) AS started,
           sum(dues - earlier) FILTER (dues > earlier) AS raised,
           sum(dues - earlier) FILTER (dues < earlier) AS lowered,
           sum(-earlier) FILTER (dues IS NULL) AS stopped,
           sum(dues) AS closing_dues
    FROM billed FULL JOIN carried USING (month_end, sk_location, booking)
    WHERE month_end <= DATE '2026-05-31'
    GROUP BY ALL
)
SELECT month_end, sk_location,
       coalesce(COLUMNS(* EXCLUDE (month_end, sk_location)), 0)::DECIMAL(28, 2)
FROM totals
