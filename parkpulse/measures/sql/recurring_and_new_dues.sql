SELECT month_end, sk_location,
       (sum(membership_revenue) FILTER (recurring))::DECIMAL(28, 2) AS recurring_dues_collected,
       (sum(membership_revenue) FILTER (NOT recurring))::DECIMAL(28, 2)
           AS new_dues_collected_with_refunds
FROM $park_revenue
WHERE recurring IS NOT NULL
GROUP BY ALL
