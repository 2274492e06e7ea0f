WITH lines AS (
    SELECT *, membership_revenue AS amount FROM $park_revenue WHERE NOT recurring AND amount <> 0
), assigned AS (
    SELECT *,
           coalesce(
               (SELECT max(s.month_end) FROM lines s
                WHERE l.amount < 0 AND s.amount > 0 AND s.sk_date_record <= l.sk_date_record
                  AND s.sk_location = l.sk_location AND s.sk_booking = l.sk_booking
                  AND s.sk_product = l.sk_product),
               month_end
           ) AS belongs_to
    FROM lines l
), booked AS (
    SELECT month_end, sk_location, sum(amount) AS total,
           sum(amount) FILTER (belongs_to < month_end) AS outgoing
    FROM assigned
    GROUP BY ALL
), received AS (
    SELECT belongs_to AS month_end, sk_location, sum(amount) AS incoming
    FROM assigned
    WHERE belongs_to < assigned.month_end
    GROUP BY ALL
)
SELECT month_end, sk_location,
       total::DECIMAL(28, 2) AS dues_as_booked,
       coalesce(outgoing, 0)::DECIMAL(28, 2) AS refunds_moved_out,
       coalesce(incoming, 0)::DECIMAL(28, 2) AS refunds_moved_in,
       (total - refunds_moved_out + refunds_moved_in)::DECIMAL(28, 2) AS dues_restated
FROM booked LEFT JOIN received USING (month_end, sk_location)
