WITH channels AS (
    SELECT month_end, sk_location,
           unnest(['total', 'inpark', 'online']) AS channel,
           unnest([new_members_total, new_members_inpark, new_members_online]) AS joiners,
           unnest([potentials_total, potentials_inpark, potentials_online]) AS guests
    FROM $spine_potentials LEFT JOIN $new_members USING (month_end, sk_location)
    WHERE month_end <= DATE '2026-05-31'
)
SELECT c.month_end, sk_location, channel,
       coalesce(c.joiners, 0) AS joined,
       coalesce(c.guests, 0) AS potentials,
       if(c.guests > 0, coalesce(c.joiners, 0) / c.guests, NULL) AS conversion_rate,
       if(sum(recent.guests) > 0, coalesce(sum(recent.joiners), 0) / sum(recent.guests), NULL)
           AS conversion_rate_3m
FROM channels c JOIN channels recent USING (sk_location, channel)
WHERE date_diff('month', recent.month_end, c.month_end) BETWEEN 0 AND 2
GROUP BY c.month_end, sk_location, channel, c.joiners, c.guests
