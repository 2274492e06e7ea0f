-- Every membership row beside each trading month at whose end it is active.
SELECT month_end, sk_location, sk_ticket, month_end - joined + 1 AS tenure
FROM $trading_months JOIN $park_memberships USING (sk_location)
WHERE joined <= month_end AND coalesce(ended > month_end, true)
