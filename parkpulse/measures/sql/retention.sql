SELECT month_end, sk_location,
       count(DISTINCT sk_ticket) AS retention_cohort_size,
       count(DISTINCT sk_ticket) FILTER (cycles < 1) AS churn_first_month,
       count(DISTINCT sk_ticket) FILTER (cycles >= 1) AS retention_retained_m1,
       count(DISTINCT sk_ticket) FILTER (cycles >= 2) AS retention_retained_m2,
       count(DISTINCT sk_ticket) FILTER (cycles >= 3) AS retention_retained_m3,
       count(DISTINCT sk_ticket) FILTER (cycles >= 4) AS retention_retained_m4,
       count(DISTINCT sk_ticket) FILTER (cycles >= 5) AS retention_retained_m5,
       count(DISTINCT sk_ticket) FILTER (cycles >= 6) AS retention_retained_m6,
       count(DISTINCT sk_ticket) FILTER (cycles >= 9) AS retention_retained_m9,
       count(DISTINCT sk_ticket) FILTER (cycles >= 12) AS retention_retained_m12_plus
FROM $cohort_members
GROUP BY ALL
