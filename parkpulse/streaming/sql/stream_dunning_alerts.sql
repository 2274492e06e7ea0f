SELECT sk_ticket, failed_on, failed_on + 33 AS deadline, paid_on AS paid_late_on
FROM $failed_payments
WHERE deadline < DATE '2026-06-15' AND coalesce(paid_on > deadline, true)
