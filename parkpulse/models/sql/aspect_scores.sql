-- Each member survey's mean score per question, the input of the satisfaction regression.
SELECT sk_survey, if(overall, 'overall', questionprompt) AS question,
       avg(try_cast(responsenumeric AS INTEGER)) AS score
FROM $member_ratings
WHERE responsenumeric IN ('1', '2', '3', '4', '5') AND questionprompt IS NOT NULL
GROUP BY ALL
