SELECT sk_booking,
       sum(ticketquantity) FILTER (holygrailgroup = 'Socks') AS socks,
       sum(ticketquantity) FILTER (holygrailgroup = 'Admission') AS admissions
FROM fact_revenue JOIN dim_product USING (sk_product)
WHERE ticketquantity > 0
GROUP BY ALL
