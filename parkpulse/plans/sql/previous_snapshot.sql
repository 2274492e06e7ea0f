WITH run AS (SELECT DATE '2026-05-15' AS as_of)
SELECT * FROM $past_snapshot_rows
