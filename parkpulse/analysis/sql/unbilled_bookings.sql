SELECT month_end, sk_location, sk_booking FROM $due_bookings WHERE NOT billed
