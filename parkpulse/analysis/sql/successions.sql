-- Each of tickets, which the enclosing statement supplies, beside its successor.
SELECT t.*, s.sk_ticket AS next_ticket, s.start AS next_start, s.plan AS next_plan
FROM tickets t JOIN tickets s USING (holder)
WHERE s.start > t.start AND s.start BETWEEN t.upgraded_on AND last_day(t.upgraded_on)
QUALIFY row_number() OVER (PARTITION BY t.sk_ticket ORDER BY s.start, s.sk_ticket) = 1
