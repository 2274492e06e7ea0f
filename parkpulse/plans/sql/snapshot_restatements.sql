WITH old_run AS $previous_snapshot, new_run AS $month_end_snapshot,
gates (measure, cycles) AS (
    VALUES ('churn_first_month', 1), ('retention_retained_m1', 1), ('retention_retained_m2', 2),
           ('retention_retained_m3', 3), ('retention_retained_m4', 4), ('retention_retained_m5', 5),
           ('retention_retained_m6', 6), ('retention_retained_m9', 9),
           ('retention_retained_m12_plus', 12)
)
SELECT * EXCLUDE (cycles),
       if(sk_date_record + 33 * cycles BETWEEN DATE '2026-05-16' AND DATE '2026-06-15',
          'matured', 'late_rows') AS cause
FROM $changed_figures LEFT JOIN gates USING (measure)
WHERE sk_date_record <= DATE '2026-04-30'
