-- The figures that differ between old_run and new_run, which the enclosing statement supplies.
SELECT sk_date_record, sk_location, measure, old_value, new_value
FROM (
    UNPIVOT old_run ON COLUMNS(* EXCLUDE (sk_date_record, sk_location))
    INTO NAME measure VALUE old_value
) FULL JOIN (
    UNPIVOT new_run ON COLUMNS(* EXCLUDE (sk_date_record, sk_location))
    INTO NAME measure VALUE new_value
) USING (sk_date_record, sk_location, measure)
WHERE coalesce(abs(old_value - new_value) > 1e-9, true)
