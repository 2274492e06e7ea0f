-- The three stops take precedence in alphabetical order.
WITH log AS $ticket_events
SELECT r.sk_ticket, r.sk_date AS reactivated_on, s.sk_date AS stopped_on, s.eventtype AS stop_event,
       (r.sk_date - s.sk_date)::INTEGER AS gap_days
FROM log r
LEFT JOIN log s ON s.sk_ticket = r.sk_ticket AND s.sk_date <= r.sk_date
               AND s.eventtype IN ('Cancelled', 'Lapsed', 'Paused')
WHERE r.eventtype = 'Reactivated'
QUALIFY row_number() OVER (
    PARTITION BY r.sk_ticket, r.sk_date ORDER BY s.sk_date DESC, s.eventtype
) = 1
