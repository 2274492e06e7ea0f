SELECT sk_location, sk_location_active
FROM dim_location
WHERE country IN ('US', 'CA', 'Hong Kong')
