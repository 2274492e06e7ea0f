WITH traded AS $trading_months, populated AS (
    SELECT month_end, sk_location, count(DISTINCT sk_ticket) AS members_active
    FROM $complete_months
    JOIN $park_memberships ON joined <= month_end AND coalesce(ended > month_end, true)
    GROUP BY ALL
)
SELECT p.*,
       (SELECT max(t.month_end) FROM traded t
        WHERE t.sk_location = p.sk_location AND t.month_end < p.month_end) AS last_revenue_month
FROM populated p ANTI JOIN traded USING (month_end, sk_location)
WHERE members_active > 0
