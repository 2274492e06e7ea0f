WITH bookings AS (
    SELECT sk_booking, bool_or(online IS FALSE)::INTEGER AS is_inpark
    FROM $park_memberships
    WHERE joined IS NOT NULL AND sk_booking IS NOT NULL
    GROUP BY ALL
)
SELECT sk_booking, coalesce(socks, 0)::BIGINT AS sock_qty_raw, is_inpark
FROM bookings LEFT JOIN $booked_goods USING (sk_booking)
