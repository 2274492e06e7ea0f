SELECT DISTINCT month_end, sk_location, sk_booking,
       EXISTS (
           SELECT 1 FROM $park_revenue r
           WHERE r.month_end = t.month_end AND r.sk_location = t.sk_location
             AND r.sk_booking = m.sk_booking AND r.recurring AND r.membership_revenue > 0
       ) AS billed
FROM $trading_months t JOIN $park_memberships m USING (sk_location)
WHERE sk_booking IS NOT NULL AND month_end <= DATE '2026-05-31'
  AND last_day(joined) < month_end AND coalesce(ended > month_end, true)
