WITH held AS (
    SELECT sk_household, sk_ticket, joined, coalesce(ended, DATE 'infinity') AS until
    FROM $classified_memberships
    WHERE sk_household IS NOT NULL AND until >= joined
), openings AS (
    SELECT DISTINCT sk_household, joined AS spell_start
    FROM held h
    WHERE NOT EXISTS (
        SELECT 1 FROM held other
        WHERE other.sk_household = h.sk_household AND other.joined < h.joined
          AND other.until >= h.joined
    )
), spells AS (
    SELECT h.sk_household, spell_start, nullif(max(until), DATE 'infinity') AS spell_end,
           count(DISTINCT sk_ticket) AS tickets
    FROM held h ASOF JOIN openings o ON o.sk_household = h.sk_household AND joined >= spell_start
    GROUP BY ALL
)
SELECT *,
       (spell_start - lag(spell_end) OVER (PARTITION BY sk_household ORDER BY spell_start))::INTEGER
           AS days_since_previous
FROM spells
