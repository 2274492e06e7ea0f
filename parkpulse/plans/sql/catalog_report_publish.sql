SELECT s.*, locationname, district, region, country,
       year(sk_date_record)::INTEGER AS calendar_year,
       quarter(sk_date_record)::INTEGER AS calendar_quarter
FROM $month_end_snapshot s LEFT JOIN dim_location p ON p.sk_location = s.sk_location
