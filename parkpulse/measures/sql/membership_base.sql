SELECT m.sk_location, l.sk_location_active, m.* EXCLUDE (sk_location, loaded_at)
FROM fact_membership m JOIN $location_map l ON l.sk_location = m.sk_location
