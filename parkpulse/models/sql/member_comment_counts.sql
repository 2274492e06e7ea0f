-- The comments that survey_comment_themes divides among its themes.
SELECT last_day(sk_date_survey) AS month_end, sk_location_active AS sk_location,
       count(DISTINCT (sk_survey, responsetext)) AS comments
FROM fact_survey_response JOIN $location_map USING (sk_location)
WHERE sk_date_survey IS NOT NULL AND regexp_matches(responsetext, '\S')
  AND sk_survey IN (SELECT sk_survey FROM dim_survey WHERE membershipflag = 'Yes')
GROUP BY ALL
