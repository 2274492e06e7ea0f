-- Members' answers that express an opinion. park is null outside the reported locations.
SELECT r.*, q.questionprompt, l.sk_location_active AS park,
       contains(lower(q.questionprompt), 'overall satisfaction') AS overall
FROM fact_survey_response r
JOIN dim_survey_qa q USING (sk_surveyqa)
LEFT JOIN $location_map l USING (sk_location)
WHERE q.numericcode <> '99'
  AND r.sk_survey IN (SELECT sk_survey FROM dim_survey WHERE membershipflag = 'Yes')
