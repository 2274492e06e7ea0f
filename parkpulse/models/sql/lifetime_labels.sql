-- The cases of member_lifetime_model, without their predictions.
SELECT sk_ticket, if(start < DATE '2025-07-01', 'train', 'test') AS split, observed_days,
       has_churned AS churned
FROM $observed_lifetimes
WHERE observed_days > 0
