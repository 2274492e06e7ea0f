WITH presence AS (
    SELECT month_end, sk_location, sk_ticket,
           bool_or(joined <= month_before AND coalesce(ended > month_before, true)) AS at_opening,
           bool_or(joined <= month_end AND coalesce(ended > month_end, true)) AS at_closing
    FROM (SELECT *, last_day(month_end - INTERVAL 1 MONTH) AS month_before FROM $trading_months)
    LEFT JOIN $park_memberships USING (sk_location)
    GROUP BY ALL
), reported AS (
    SELECT sk_date_record AS month_end, sk_location,
           members_net_change::BIGINT AS reported_net_change
    FROM $month_end_snapshot
)
SELECT month_end, sk_location,
       count(sk_ticket) FILTER (at_opening) AS opening,
       count(sk_ticket) FILTER (at_closing AND NOT at_opening) AS entered,
       count(sk_ticket) FILTER (at_opening AND NOT at_closing) AS exited,
       count(sk_ticket) FILTER (at_closing) AS closing,
       reported_net_change,
       closing - opening - reported_net_change AS unexplained
FROM presence JOIN reported USING (month_end, sk_location)
GROUP BY month_end, sk_location, reported_net_change
