-- Each failure with the ticket's first payment on or after its day.
WITH log AS $ticket_events
SELECT f.sk_ticket, f.sk_date AS failed_on, min(p.sk_date) AS paid_on
FROM log f
LEFT JOIN log p ON p.sk_ticket = f.sk_ticket AND p.sk_date >= f.sk_date AND p.eventtype = 'Paid'
WHERE f.eventtype = 'Payment Failed'
GROUP BY ALL
