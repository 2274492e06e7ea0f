SELECT m.*,
       EXISTS (
           SELECT 1 FROM dim_customer c
           WHERE c.sk_customer = m.sk_jumpercustomer AND c.dwiscurrentflag = 1
             AND year(m.joined) - year(c.birthdate) BETWEEN 1 AND 17
       ) AS minor
FROM $park_memberships m
WHERE m.joined IS NOT NULL
  AND m.sk_product IN (
      SELECT sk_product FROM dim_product
      WHERE contains(lower(concat_ws('', productname, parentproductname)), 'parent')
  )
