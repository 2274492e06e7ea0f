SELECT m.* REPLACE (l.sk_location_active AS sk_location)
FROM $classified_memberships m JOIN $location_map l ON l.sk_location = m.sk_location
