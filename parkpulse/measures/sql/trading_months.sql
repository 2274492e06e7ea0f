SELECT DISTINCT month_end, sk_location FROM $park_revenue
