SELECT transactionlineid, loaded_at, membership_revenue, sk_date_record, sk_location,
       count(*) OVER (PARTITION BY transactionlineid) AS deliveries
FROM fact_revenue
WHERE sk_date_record IS NOT NULL AND sk_location IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transactionlineid
    ORDER BY loaded_at DESC, membership_revenue DESC NULLS LAST, sk_date_record DESC,
             sk_location DESC
) = 1
