SELECT last_day(sk_date_survey) AS month_end, park AS sk_location,
       count(DISTINCT sk_survey) AS osat_member_count,
       count(DISTINCT sk_survey) FILTER (responsenumeric = '5') AS osat_5,
       count(DISTINCT sk_survey) FILTER (responsenumeric = '4') AS osat_4,
       count(DISTINCT sk_survey) FILTER (responsenumeric = '3') AS osat_3,
       count(DISTINCT sk_survey) FILTER (responsenumeric = '2') AS osat_2,
       count(DISTINCT sk_survey) FILTER (responsenumeric = '1') AS osat_1
FROM $member_ratings
WHERE overall AND sk_date_survey IS NOT NULL AND park IS NOT NULL
GROUP BY ALL
