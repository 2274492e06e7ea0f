WITH sales AS (
    SELECT DISTINCT sk_location, sk_date_record AS last_revenue_day FROM $park_revenue
)
SELECT e.sk_location, last_revenue_day,
       min(sk_date) AS first_visit,
       max(sk_date) AS last_visit,
       count(DISTINCT sk_date) AS visited_days,
       count(*) AS check_ins
FROM $park_events e
ASOF LEFT JOIN sales s ON s.sk_location = e.sk_location AND e.sk_date >= s.last_revenue_day
WHERE eventtype = 'Checked In' AND sk_date IS DISTINCT FROM last_revenue_day
GROUP BY ALL
