SELECT month_end, sk_location,
       sum(least(tickets, sock_qty_raw))::BIGINT AS socks_w_mbr_capped,
       sum(least(tickets, sock_qty_raw) * is_inpark)::BIGINT AS socks_w_mbr_capped_inpark
FROM $booking_intake JOIN $sock_booking_bridge USING (sk_booking)
GROUP BY ALL
