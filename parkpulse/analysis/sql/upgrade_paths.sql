WITH tickets AS (SELECT * FROM $ticket_records WHERE plan IS NOT NULL)
SELECT plan AS from_product, next_plan AS to_product,
       count(*) AS upgrades, avg(next_start - start) AS avg_days_before
FROM $successions
GROUP BY ALL
