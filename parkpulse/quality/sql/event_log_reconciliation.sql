WITH counters (counter, eventtype) AS (
    VALUES ('checkin_count', 'Checked In'), ('recurr_pay_count', 'Paid'),
           ('refund_count', 'Refunded')
), on_rows AS (
    SELECT sk_ticket, counter, max(reading)::BIGINT AS stored
    FROM fact_membership
    UNPIVOT (reading FOR counter IN (checkin_count, recurr_pay_count, refund_count))
    GROUP BY ALL
), in_log AS (
    SELECT sk_ticket, counter, count(*) AS events
    FROM $named_events JOIN counters USING (eventtype)
    GROUP BY ALL
)
SELECT sk_ticket, counter, stored, coalesce(events, 0) AS logged
FROM on_rows FULL JOIN in_log USING (sk_ticket, counter)
WHERE sk_ticket IS NOT NULL AND logged <> coalesce(stored, 0)
