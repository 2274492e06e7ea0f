WITH fact_revenue AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY transactionlineid
               ORDER BY loaded_at DESC, membership_revenue DESC NULLS LAST, sk_date_record DESC,
                        sk_location DESC, sk_transactionpaymentlabel DESC NULLS LAST
           ) > 1 AS superseded
    FROM main.fact_revenue
    WHERE sk_date_record IS NOT NULL AND sk_location IS NOT NULL
)
SELECT month_end, sk_location,
       count(*) FILTER (superseded) AS surplus_rows,
       coalesce(sum(membership_revenue), 0)::DECIMAL(28, 2) AS dues_reported,
       coalesce(sum(membership_revenue) FILTER (NOT superseded), 0)::DECIMAL(28, 2) AS dues_settled,
       coalesce(sum(membership_revenue) FILTER (superseded), 0)::DECIMAL(28, 2) AS overstated_by
FROM $park_revenue
WHERE recurring IS NOT NULL
GROUP BY ALL
