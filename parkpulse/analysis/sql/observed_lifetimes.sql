SELECT sk_ticket,
       min(joined) AS start,
       (least(max(ended), DATE '2026-06-15') - start)::INTEGER AS observed_days,
       coalesce(max(ended) <= DATE '2026-06-15', false) AND NOT bool_or(upgraded) AS has_churned,
       CASE WHEN bool_or(online) THEN 'online' WHEN count(online) > 0 THEN 'inpark'
            ELSE 'unknown' END AS channel
FROM $classified_memberships
WHERE sk_ticket IS NOT NULL
GROUP BY sk_ticket
HAVING observed_days >= 0
