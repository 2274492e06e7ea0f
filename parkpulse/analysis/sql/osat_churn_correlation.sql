WITH pairs AS (
    SELECT date_diff('month', s.month_end, e.month_end) AS lag_months,
           (osat_5 + osat_4) / osat_member_count AS satisfied,
           leavers / opening AS churn_rate
    FROM $survey_osat s JOIN $churn_exposure e USING (sk_location)
)
SELECT lag_months::INTEGER AS lag_months,
       count(satisfied) AS park_months,
       if(count(DISTINCT satisfied) > 1 AND count(DISTINCT churn_rate) > 1,
          corr(satisfied, churn_rate), NULL) AS correlation
FROM range(7) lags (lag_months) LEFT JOIN pairs USING (lag_months)
GROUP BY ALL
