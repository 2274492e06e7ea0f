-- The failures that wait for the same payment are one case.
WITH dunning AS (
    SELECT min(failed_on) AS opened_on, paid_on - opened_on AS waited
    FROM $failed_payments
    GROUP BY sk_ticket, paid_on
)
SELECT last_day(opened_on) AS month_end,
       count(*) AS cases,
       count(*) FILTER (waited <= 33) AS recovered,
       count(*) FILTER (waited > 33) AS recovered_late,
       count(*) FILTER (waited IS NULL) AS unpaid,
       avg(waited) FILTER (waited <= 33) AS avg_recovery_days
FROM dunning
GROUP BY ALL
