SELECT fact_table, v.sk_location_active AS sk_location,
       count(kept.sk_location) AS kept_rows,
       count(*) - kept_rows AS dropped_rows,
       kept_rows > 0 AND dropped_rows > 0 AS history_cut
FROM $all_facts f
JOIN dim_location v ON v.sk_location = f.sk_location
LEFT JOIN $location_map kept ON kept.sk_location = f.sk_location
GROUP BY fact_table, v.sk_location_active
