-- The snapshot of a run. The enclosing statement supplies run(as_of).
WITH figures AS (
    SELECT *, ((SELECT as_of FROM run) - month_end) // 33 AS cycles_passed
    FROM $spine_potentials
    LEFT JOIN $active_members USING (month_end, sk_location)
    LEFT JOIN $new_members USING (month_end, sk_location)
    LEFT JOIN $upgrades USING (month_end, sk_location)
    LEFT JOIN $parent_addons USING (month_end, sk_location)
    LEFT JOIN $reactivated USING (month_end, sk_location)
    LEFT JOIN $churn_by_reason USING (month_end, sk_location)
    LEFT JOIN $survey_osat USING (month_end, sk_location)
    LEFT JOIN $sock_attach USING (month_end, sk_location)
    LEFT JOIN $recurring_and_new_dues USING (month_end, sk_location)
    LEFT JOIN $churn_duration USING (month_end, sk_location)
    LEFT JOIN $churn_duration_l12m USING (month_end, sk_location)
    LEFT JOIN $retention USING (month_end, sk_location)
    LEFT JOIN $tenure_bands USING (month_end, sk_location)
    WHERE month_end < (SELECT as_of FROM run)
), published AS (
    SELECT * EXCLUDE (cycles_passed) REPLACE (
               if(cycles_passed >= 1, churn_first_month, NULL) AS churn_first_month,
               if(cycles_passed >= 1, retention_retained_m1, NULL) AS retention_retained_m1,
               if(cycles_passed >= 2, retention_retained_m2, NULL) AS retention_retained_m2,
               if(cycles_passed >= 3, retention_retained_m3, NULL) AS retention_retained_m3,
               if(cycles_passed >= 4, retention_retained_m4, NULL) AS retention_retained_m4,
               if(cycles_passed >= 5, retention_retained_m5, NULL) AS retention_retained_m5,
               if(cycles_passed >= 6, retention_retained_m6, NULL) AS retention_retained_m6,
               if(cycles_passed >= 9, retention_retained_m9, NULL) AS retention_retained_m9,
               if(cycles_passed >= 12, retention_retained_m12_plus, NULL)
                   AS retention_retained_m12_plus
           ),
           coalesce(new_members_total, 0) - coalesce(upgrades_total, 0)
               AS new_members_excl_upgrades,
           new_members_excl_upgrades - coalesce(churn_total, 0) AS members_net_change,
           socks_w_mbr_capped_inpark / nullif(new_members_inpark, 0) AS sock_attach_rate_inpark
    FROM figures
)
SELECT month_end AS sk_date_record, sk_location,
       COLUMNS(* EXCLUDE (month_end, sk_location))::DOUBLE
FROM published
