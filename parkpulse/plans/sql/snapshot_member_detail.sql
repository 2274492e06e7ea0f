WITH months AS (SELECT * FROM $trading_months WHERE month_end <= DATE '2026-05-31'),
flagged AS (
    SELECT month_end, sk_location, sk_ticket, 'active' AS flag, joined
    FROM months JOIN $park_memberships USING (sk_location)
    WHERE joined <= month_end AND coalesce(ended > month_end, true)
    UNION ALL SELECT last_day(joined), sk_location, sk_ticket, 'new', NULL FROM $park_memberships
    UNION ALL SELECT last_day(sk_date_upgrade), sk_location, sk_ticket, 'upgraded', NULL
    FROM $park_memberships WHERE upgraded
    UNION ALL SELECT last_day(ended), sk_location, sk_ticket, 'churned', NULL
    FROM $park_memberships WHERE churned
    UNION ALL SELECT last_day(sk_date), park, sk_ticket, 'reactivated', NULL
    FROM $named_events WHERE eventtype = 'Reactivated'
    UNION ALL SELECT last_day(joined), sk_location, sk_ticket, if(minor, 'minor', 'addon'), NULL
    FROM $addon_sales
)
SELECT month_end AS sk_date_record, sk_location, sk_ticket,
       bool_or(flag = 'active') AS is_active,
       bool_or(flag = 'new') AS is_new,
       bool_or(flag = 'upgraded') AS is_upgraded,
       bool_or(flag = 'churned') AS is_churned,
       bool_or(flag = 'reactivated') AS is_reactivated,
       bool_or(flag IN ('addon', 'minor')) AS is_parent_addon,
       bool_or(flag = 'minor') AS is_addon_under18,
       (month_end + 1 - min(joined))::INTEGER AS tenure_days
FROM flagged JOIN months USING (month_end, sk_location)
WHERE sk_ticket IS NOT NULL
GROUP BY month_end, sk_location, sk_ticket
