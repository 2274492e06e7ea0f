SELECT month_end, sk_location,
       count(sk_booking) AS bookings_due,
       count(sk_booking) FILTER (NOT billed) AS bookings_unbilled
FROM $trading_months LEFT JOIN $due_bookings USING (month_end, sk_location)
WHERE month_end <= DATE '2026-05-31'
GROUP BY ALL
