SELECT sk_product,
       CASE online WHEN true THEN 'online' WHEN false THEN 'inpark' ELSE 'unknown' END AS channel,
       milestone,
       count(DISTINCT sk_ticket) AS eligible,
       count(DISTINCT sk_ticket) FILTER (cycles >= milestone) AS retained,
       retained / eligible AS retention_rate
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 9, 12]) AS milestone FROM $cohort_members)
WHERE sk_ticket IS NOT NULL AND sk_product IS NOT NULL
  AND DATE '2026-06-15' - month_end >= 33 * milestone
GROUP BY sk_product, channel, milestone
