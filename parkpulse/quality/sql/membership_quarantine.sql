SELECT sk_ticket, sk_location, sk_date_join, sk_date_termination, loaded_at,
       concat_ws(
           ',',
           if(cancel_days <> ended - joined, 'days_mismatch', NULL),
           if(ended < joined, 'ends_before_join', NULL),
           if(ended IS NOT NULL AND cancel_days IS NULL, 'missing_days', NULL),
           if(joined IS NULL, 'missing_join', NULL),
           if(ended IS NOT NULL AND cancel_reason IS NULL, 'missing_reason', NULL),
           if(sk_ticket IS NULL, 'missing_ticket', NULL),
           if(count(sk_ticket) OVER (PARTITION BY sk_ticket) > 1, 'repeated_ticket', NULL),
           if(upgraded AND sk_date_upgrade IS NULL, 'undated_upgrade', NULL),
           if(sk_location IN (SELECT sk_location FROM dim_location), NULL, 'unknown_location')
       ) AS reasons
FROM $classified_memberships
QUALIFY reasons <> ''
