SELECT sk_ticket, min(joined) AS start, min(sk_jumpercustomer) AS holder, min(sk_product) AS plan,
       min(sk_date_upgrade) FILTER (upgraded) AS upgraded_on
FROM $classified_memberships
WHERE sk_ticket IS NOT NULL
GROUP BY sk_ticket
HAVING start IS NOT NULL AND holder IS NOT NULL
