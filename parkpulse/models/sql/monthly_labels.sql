-- The cases of active_churn_risk_model, without their predictions.
SELECT month_end, sk_ticket,
       CASE WHEN year(month_end) = 2025 THEN 'train'
            WHEN month_end = DATE '2026-05-31' THEN 'score' ELSE 'test' END AS split,
       if(split = 'score', NULL, leaves::INTEGER) AS label
FROM $member_months
WHERE year(month_end) >= 2025
