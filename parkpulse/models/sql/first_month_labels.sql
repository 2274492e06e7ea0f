-- The cases of first_month_churn_model, without their predictions.
SELECT sk_ticket,
       CASE WHEN min(joined) < DATE '2025-07-01' THEN 'train'
            WHEN min(joined) <= DATE '2026-04-30' THEN 'test' ELSE 'score' END AS split,
       if(split = 'score', NULL, (count(ended) FILTER (cancel_days <= 33) > 0)::INTEGER) AS label
FROM $classified_memberships
WHERE sk_ticket IS NOT NULL
GROUP BY sk_ticket
HAVING count(joined) > 0 AND NOT bool_or(upgraded)
