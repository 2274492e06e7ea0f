WITH curves AS (
    SELECT month_end, sk_location, milestone, month_end + 33 * milestone AS matures_on,
           count(DISTINCT sk_ticket) AS cohort_size,
           count(DISTINCT sk_ticket) FILTER (cycles >= milestone) AS survivors
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 9, 12]) AS milestone FROM $cohort_members)
    GROUP BY ALL
)
SELECT * EXCLUDE (survivors),
       if(matures_on <= DATE '2026-06-15', survivors, NULL) AS retained,
       retained / nullif(cohort_size, 0) AS retention_rate
FROM curves
