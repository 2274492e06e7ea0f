WITH lines AS (
    SELECT r.*, b.bookinglocationstandardized IN ('Online Sales', 'Venue Manager') AS online
    FROM $park_revenue r LEFT JOIN dim_booking b USING (sk_booking)
)
SELECT month_end, sk_location,
       sum(potentials)::BIGINT AS potentials_total,
       sum(if(online IS FALSE, potentials, 0))::BIGINT AS potentials_inpark,
       sum(if(online IS TRUE, potentials, 0))::BIGINT AS potentials_online
FROM lines
GROUP BY ALL
