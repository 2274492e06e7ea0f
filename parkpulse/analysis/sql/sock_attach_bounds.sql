SELECT month_end, sk_location,
       sum(tickets)::BIGINT AS members,
       sum(greatest(least(tickets, coalesce(socks, 0) - coalesce(admissions, 0)), 0))::BIGINT
           AS socks_at_least,
       sum(least(tickets, coalesce(socks, 0)))::BIGINT AS socks_at_most
FROM $booking_intake LEFT JOIN $booked_goods USING (sk_booking)
GROUP BY ALL
