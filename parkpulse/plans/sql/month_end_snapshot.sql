WITH run AS (SELECT DATE '2026-06-15' AS as_of)
SELECT * FROM $snapshot_rows
