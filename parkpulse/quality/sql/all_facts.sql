-- The rows of the four facts, each with its table's name and the day it is about.
SELECT 'fact_membership' AS fact_table, sk_date_join AS happened_on, * FROM fact_membership
UNION ALL BY NAME
SELECT 'fact_revenue' AS fact_table, sk_date_record AS happened_on, * FROM fact_revenue
UNION ALL BY NAME
SELECT 'fact_pass_event' AS fact_table, sk_date AS happened_on, * FROM fact_pass_event
UNION ALL BY NAME
SELECT 'fact_survey_response' AS fact_table, sk_date_survey AS happened_on, *
FROM fact_survey_response
