WITH items AS (
    SELECT DISTINCT sk_booking, sk_product
    FROM fact_revenue SEMI JOIN fact_membership USING (sk_booking)
    WHERE ticketquantity > 0 AND sk_product IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sk_product) AS baskets FROM items
)
SELECT a.sk_product AS product_a, b.sk_product AS product_b, count(*) AS bookings_both,
       a.baskets AS bookings_a, b.baskets AS bookings_b,
       count(*) * (SELECT count(DISTINCT sk_booking) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (sk_booking)
WHERE a.sk_product < b.sk_product
GROUP BY product_a, product_b, bookings_a, bookings_b
HAVING bookings_both >= 5
