WITH sides AS (
    SELECT sk_date_record, sk_location, churn_first_month,
           unnest(['potentials', 'new_members', 'churn', 'osat', 'tenure', 'cohort']) AS rule_name,
           unnest([potentials_total, new_members_total, churn_total, osat_member_count,
                   members_active, retention_cohort_size]) AS whole,
           unnest([[potentials_inpark, potentials_online],
                   [new_members_inpark, new_members_online],
                   [churn_voluntary, churn_involuntary],
                   [osat_1, osat_2, osat_3, osat_4, osat_5],
                   [active_age_lt1m, active_age_1to3m, active_age_3to6m, active_age_6to9m,
                    active_age_9to12m, active_age_12m_plus],
                   [churn_first_month, retention_retained_m1]]) AS parts
    FROM $month_end_snapshot
)
SELECT sk_date_record, sk_location, rule_name,
       coalesce(whole, 0)::BIGINT AS total,
       coalesce(list_sum(parts), 0)::BIGINT AS breakdown,
       total - breakdown AS difference
FROM sides
WHERE difference <> 0 AND (rule_name <> 'cohort' OR churn_first_month IS NOT NULL)
