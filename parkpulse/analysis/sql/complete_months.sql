SELECT last_day(first_day) AS month_end
FROM range(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) months (first_day)
