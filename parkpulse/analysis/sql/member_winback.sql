WITH leavings AS (
    SELECT *,
           (SELECT min(other.sk_date_join) FROM fact_membership other
            WHERE other.sk_jumpercustomer = m.sk_jumpercustomer AND other.sk_ticket <> m.sk_ticket
              AND other.sk_date_join > m.ended) - ended AS days_away
    FROM $classified_memberships m
    WHERE churned AND sk_ticket IS NOT NULL AND sk_jumpercustomer IS NOT NULL
)
SELECT last_day(ended) AS month_end,
       if(involuntary, 'involuntary', 'voluntary') AS churn_kind,
       count(DISTINCT sk_jumpercustomer) AS leavers,
       count(DISTINCT sk_jumpercustomer) FILTER (days_away <= 90) AS back_90d,
       count(DISTINCT sk_jumpercustomer) FILTER (days_away <= 365) AS back_365d
FROM leavings
GROUP BY ALL
