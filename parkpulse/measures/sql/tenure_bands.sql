SELECT month_end, sk_location,
       count(DISTINCT sk_ticket) FILTER (tenure <= 29) AS active_age_lt1m,
       count(DISTINCT sk_ticket) FILTER (tenure BETWEEN 30 AND 90) AS active_age_1to3m,
       count(DISTINCT sk_ticket) FILTER (tenure BETWEEN 91 AND 182) AS active_age_3to6m,
       count(DISTINCT sk_ticket) FILTER (tenure BETWEEN 183 AND 273) AS active_age_6to9m,
       count(DISTINCT sk_ticket) FILTER (tenure BETWEEN 274 AND 364) AS active_age_9to12m,
       count(DISTINCT sk_ticket) FILTER (tenure >= 365) AS active_age_12m_plus
FROM $month_end_members
GROUP BY ALL
