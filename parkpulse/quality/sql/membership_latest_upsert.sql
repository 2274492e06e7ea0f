SELECT sk_ticket, loaded_at, sk_date_termination, sk_date_join, sk_location, conv_type,
       cancel_reason, cancel_days, count(*) OVER (PARTITION BY sk_ticket) AS rows_seen
FROM fact_membership
WHERE sk_ticket IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sk_ticket
    ORDER BY loaded_at DESC, sk_date_termination DESC NULLS LAST, sk_date_join DESC NULLS LAST,
             sk_location DESC NULLS LAST, conv_type DESC NULLS LAST, cancel_reason DESC NULLS LAST,
             cancel_days DESC NULLS LAST
) = 1
