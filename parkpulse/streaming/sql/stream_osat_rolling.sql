WITH mondays AS (
    SELECT DISTINCT period_start
    FROM (
        SELECT sk_date_survey - unnest(range(28))::INTEGER AS period_start FROM fact_survey_response
    )
    WHERE dayname(period_start) = 'Monday'
)
SELECT period_start, park AS sk_location,
       count(DISTINCT sk_survey) AS surveys,
       count(DISTINCT sk_survey) FILTER (responsenumeric IN ('4', '5')) AS satisfied,
       count(DISTINCT sk_survey) FILTER (responsenumeric IN ('1', '2')) AS dissatisfied
FROM $member_ratings JOIN mondays ON sk_date_survey BETWEEN period_start AND period_start + 27
WHERE overall AND park IS NOT NULL
GROUP BY ALL
