WITH links (fact_table, key_column, table_name) AS (
    VALUES ('fact_membership', 'sk_location', 'dim_location'),
           ('fact_membership', 'sk_product', 'dim_product'),
           ('fact_membership', 'sk_jumpercustomer', 'dim_customer'),
           ('fact_membership', 'sk_booking', 'dim_booking'),
           ('fact_revenue', 'sk_location', 'dim_location'),
           ('fact_revenue', 'sk_booking', 'dim_booking'),
           ('fact_revenue', 'sk_product', 'dim_product'),
           ('fact_revenue', 'sk_transactionpaymentlabel', 'dim_payment_label'),
           ('fact_pass_event', 'sk_location', 'dim_location'),
           ('fact_pass_event', 'sk_eventtype', 'dim_pass_event'),
           ('fact_survey_response', 'sk_location', 'dim_location'),
           ('fact_survey_response', 'sk_survey', 'dim_survey'),
           ('fact_survey_response', 'sk_surveyqa', 'dim_survey_qa')
), used AS (
    SELECT fact_table, key_column, key, 1 AS one
    FROM $all_facts
    UNPIVOT INCLUDE NULLS (key FOR key_column IN (
        sk_location, sk_product, sk_jumpercustomer, sk_booking, sk_transactionpaymentlabel,
        sk_eventtype, sk_survey, sk_surveyqa
    ))
), known AS (
    SELECT DISTINCT table_name, key, true AS found FROM $dimension_entries
)
SELECT fact_table, key_column,
       count(one) AS row_count,
       count(one) - count(key) AS null_rows,
       count(key) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NULL) AS orphan_keys
FROM links LEFT JOIN used USING (fact_table, key_column) LEFT JOIN known USING (table_name, key)
GROUP BY fact_table, key_column
