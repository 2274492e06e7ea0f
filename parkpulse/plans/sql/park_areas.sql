SELECT DISTINCT v.sk_location_active AS sk_location,
       coalesce(p.region, '(none)') AS region,
       coalesce(p.district, '(none)') AS district
FROM dim_location v LEFT JOIN dim_location p ON p.sk_location = v.sk_location_active
