SELECT DATE '2026-03-15' AS run_date, *
FROM (WITH run AS (SELECT DATE '2026-03-15' AS as_of) SELECT * FROM $past_snapshot_rows)
UNION ALL
SELECT DATE '2026-04-15', *
FROM (WITH run AS (SELECT DATE '2026-04-15' AS as_of) SELECT * FROM $past_snapshot_rows)
UNION ALL
SELECT DATE '2026-05-15', * FROM $previous_snapshot
