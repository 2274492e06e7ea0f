WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, sk_booking, sk_product, sk_date_record AS paid_on,
           (membership_revenue::DECIMAL(28, 2) * 100)::BIGINT AS cents
    FROM fact_revenue
    WHERE sk_date_record IS NOT NULL AND membership_revenue <> 0
), matches AS (
    SELECT line, paid_on, cents, sk_ticket,
           count(*) FILTER (joined <= paid_on AND coalesce(ended > paid_on, true)) > 0 AS active
    FROM lines JOIN $classified_memberships USING (sk_booking, sk_product)
    WHERE sk_ticket IS NOT NULL
    GROUP BY ALL
), recipients AS (
    SELECT *, count(*) OVER (PARTITION BY line) AS sharers,
           row_number() OVER (PARTITION BY line ORDER BY sk_ticket) AS place
    FROM (SELECT * FROM matches QUALIFY active = bool_or(active) OVER (PARTITION BY line))
), months AS (
    SELECT sk_ticket, last_day(paid_on) AS month_end, count(*) AS line_count,
           (sum(greatest(share, 0))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS charged,
           (sum(least(share, 0))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS refunded
    FROM (
        SELECT *, if(place <= abs(cents) % sharers, 1, 0) AS leftover,
               sign(cents) * (abs(cents) // sharers + leftover) AS share
        FROM recipients
    )
    GROUP BY ALL
)
SELECT *, (sum(charged + refunded) OVER to_date)::DECIMAL(28, 2) AS net_to_date
FROM months
WINDOW to_date AS (PARTITION BY sk_ticket ORDER BY month_end)
