-- The snapshot from the fact rows loaded before a run. The enclosing statement supplies run(as_of).
WITH cutoff AS (SELECT epoch(as_of) FROM run),
     fact_membership AS (FROM main.fact_membership WHERE epoch(loaded_at) < (FROM cutoff)),
     fact_revenue AS (FROM main.fact_revenue WHERE epoch(loaded_at) < (FROM cutoff)),
     fact_pass_event AS (FROM main.fact_pass_event WHERE epoch(loaded_at) < (FROM cutoff)),
     fact_survey_response AS (FROM main.fact_survey_response WHERE epoch(loaded_at) < (FROM cutoff))
SELECT * FROM $snapshot_rows
