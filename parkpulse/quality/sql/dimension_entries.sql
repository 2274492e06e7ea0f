SELECT 'dim_location' AS table_name, sk_location AS key, d::VARCHAR AS content FROM dim_location d
UNION ALL SELECT 'dim_product', sk_product, d::VARCHAR FROM dim_product d
UNION ALL SELECT 'dim_pass_event', sk_eventtype, d::VARCHAR FROM dim_pass_event d
UNION ALL SELECT 'dim_payment_label', sk_transactionpaymentlabel, d::VARCHAR
          FROM dim_payment_label d
UNION ALL SELECT 'dim_survey_qa', sk_surveyqa, d::VARCHAR FROM dim_survey_qa d
UNION ALL SELECT 'dim_booking', sk_booking, d::VARCHAR FROM dim_booking d
UNION ALL SELECT 'dim_customer', sk_customer, d::VARCHAR
          FROM dim_customer d WHERE dwiscurrentflag = 1
UNION ALL SELECT 'dim_survey', sk_survey, d::VARCHAR FROM dim_survey d
