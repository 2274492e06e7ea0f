WITH dimensions AS (
    SELECT unnest(['dim_location', 'dim_product', 'dim_pass_event', 'dim_payment_label',
                   'dim_survey_qa', 'dim_booking', 'dim_customer', 'dim_survey']) AS table_name
), per_key AS (
    SELECT table_name, key, count(*) AS copies, count(DISTINCT content) AS variants
    FROM $dimension_entries
    GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS distinct_keys,
       count(key) FILTER (copies > 1) AS repeated_keys,
       count(key) FILTER (variants > 1) AS conflicting_keys,
       null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM dimensions LEFT JOIN per_key USING (table_name)
GROUP BY table_name
