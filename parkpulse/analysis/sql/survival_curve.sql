WITH tickets AS $observed_lifetimes, steps AS (
    SELECT channel, tenure_days, count(*) AS at_risk,
           count(*) FILTER (has_churned AND observed_days = tenure_days) AS churned
    FROM (SELECT DISTINCT channel, observed_days AS tenure_days FROM tickets WHERE has_churned)
    JOIN tickets USING (channel)
    WHERE observed_days >= tenure_days
    GROUP BY ALL
)
SELECT *,
       product(1 - churned / at_risk) OVER (PARTITION BY channel ORDER BY tenure_days) AS survival
FROM steps
