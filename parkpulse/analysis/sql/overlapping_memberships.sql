WITH held AS (
    SELECT DISTINCT sk_jumpercustomer, sk_ticket,
           unnest(range(joined, least(ended, DATE '2026-06-15'), INTERVAL 1 DAY))::DATE AS held_on
    FROM $classified_memberships
)
SELECT sk_jumpercustomer, a.sk_ticket AS ticket_a, b.sk_ticket AS ticket_b,
       min(held_on) AS first_day, count(*)::INTEGER AS overlap_days
FROM held a JOIN held b USING (sk_jumpercustomer, held_on)
WHERE a.sk_ticket < b.sk_ticket
GROUP BY ALL
