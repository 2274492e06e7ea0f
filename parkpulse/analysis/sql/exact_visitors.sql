-- The true numbers that approx_visiting_members estimates.
WITH visits AS (
    SELECT sk_ticket, sk_date, unnest([park::VARCHAR, 'all']) AS area
    FROM $named_events
    WHERE eventtype = 'Checked In'
      AND sk_ticket IS NOT NULL AND sk_date IS NOT NULL AND park IS NOT NULL
), periods AS (
    SELECT *, unnest([strftime(sk_date, '%Y-%m'), strftime(sk_date, '%Y'), 'all']) AS period
    FROM visits
)
SELECT area, period, count(DISTINCT sk_ticket) AS visitors FROM periods GROUP BY ALL
