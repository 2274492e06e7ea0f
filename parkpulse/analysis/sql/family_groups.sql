WITH RECURSIVE people AS (
    SELECT sk_household,
           unnest([sk_jumpercustomer, sk_purchasingcustomer]) AS person,
           unnest([sk_purchasingcustomer, sk_jumpercustomer]) AS partner
    FROM fact_membership
), links AS (
    SELECT person, partner FROM people
    UNION
    SELECT a.person, b.person FROM people a JOIN people b USING (sk_household)
), kin AS (
    SELECT person AS sk_customer, person AS reached FROM people WHERE person IS NOT NULL
    UNION
    SELECT sk_customer, partner FROM kin JOIN links ON person = reached WHERE partner IS NOT NULL
)
SELECT sk_customer, min(reached) AS family_id, count(DISTINCT reached) AS family_size
FROM kin
GROUP BY ALL
