SELECT sk_booking, count(DISTINCT sk_ticket) AS tickets, sock_qty_raw,
       least(tickets, sock_qty_raw) AS sock_qty_capped
FROM $park_memberships JOIN $sock_booking_bridge USING (sk_booking)
WHERE joined IS NOT NULL
GROUP BY sk_booking, sock_qty_raw
