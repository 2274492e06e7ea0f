-- Dated revenue lines by park and month. recurring is null where the place of payment is unknown.
SELECT r.* REPLACE (l.sk_location_active AS sk_location),
       last_day(r.sk_date_record) AS month_end,
       contains(lower(p.transactionlocation), 'recurring') AS recurring
FROM fact_revenue r
JOIN $location_map l ON l.sk_location = r.sk_location
LEFT JOIN dim_payment_label p ON p.sk_transactionpaymentlabel = r.sk_transactionpaymentlabel
WHERE r.sk_date_record IS NOT NULL
