WITH placed AS (
    SELECT *, unnest(['district', 'region', 'company']) AS area_level,
           unnest([district, region, 'all']) AS area
    FROM $month_end_snapshot JOIN $park_areas USING (sk_location)
)
SELECT area_level, area, sk_date_record AS month_end,
       sum(dur_churn_wtavg_days_sum)::BIGINT AS days_sum,
       sum(dur_churn_wtavg_member_count)::BIGINT AS member_count,
       days_sum / nullif(member_count, 0) / 30.44 AS avg_months,
       sum(dur_churn_l12m_wtavg_days_sum)::BIGINT AS l12m_days_sum,
       sum(dur_churn_l12m_wtavg_member_count)::BIGINT AS l12m_member_count,
       l12m_days_sum / nullif(l12m_member_count, 0) / 30.44 AS l12m_avg_months
FROM placed
GROUP BY area_level, area, sk_date_record
