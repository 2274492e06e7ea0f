WITH sellers AS (
    SELECT sk_location, sk_bookingcreatedbyemployee,
           count(DISTINCT sk_ticket) AS addons,
           count(DISTINCT sk_ticket) FILTER (minor) AS under18
    FROM $addon_sales
    WHERE sk_ticket IS NOT NULL AND sk_bookingcreatedbyemployee IS NOT NULL
    GROUP BY ALL
)
SELECT *, under18 / addons AS under18_share,
       (SELECT sum(c.under18) / sum(c.addons) FROM sellers c
        WHERE c.sk_location = s.sk_location
          AND c.sk_bookingcreatedbyemployee <> s.sk_bookingcreatedbyemployee) AS colleague_share
FROM sellers s
