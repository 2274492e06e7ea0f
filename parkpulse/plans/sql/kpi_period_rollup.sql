WITH placed AS (
    SELECT *, unnest(['region', 'company']) AS area_level, unnest([region, 'all']) AS area
    FROM $month_end_snapshot JOIN $park_areas USING (sk_location)
), periods AS (
    SELECT *, date_trunc(period_type, sk_date_record)::DATE AS period_start
    FROM (SELECT *, unnest(['quarter', 'year']) AS period_type FROM placed)
), closed AS (
    SELECT *,
           max(sk_date_record) OVER (PARTITION BY area_level, area, period_type, period_start)
               AS closing_month
    FROM periods
)
SELECT area_level, area, period_type, period_start,
       count(DISTINCT sk_location) AS parks,
       coalesce(sum(new_members_total), 0)::BIGINT AS new_members_total,
       coalesce(sum(churn_total), 0)::BIGINT AS churn_total,
       coalesce(sum(recurring_dues_collected::DECIMAL(28, 2)), 0)::DECIMAL(28, 2)
           AS recurring_dues_collected,
       coalesce(sum(members_active) FILTER (sk_date_record = closing_month), 0)::BIGINT
           AS closing_active,
       coalesce(sum(socks_w_mbr_capped_inpark), 0) / nullif(sum(new_members_inpark), 0)
           AS sock_attach_rate_inpark
FROM closed
GROUP BY ALL
