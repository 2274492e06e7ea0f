WITH dues AS (
    SELECT month_end, sk_location, coalesce(recurring_dues_collected, 0) AS billed,
           coalesce(new_dues_collected_with_refunds, 0) AS sold
    FROM $recurring_and_new_dues
)
SELECT d.month_end,
       count(*) AS comparable_parks,
       sum(d.billed)::DECIMAL(28, 2) AS recurring_dues,
       sum(p.billed)::DECIMAL(28, 2) AS recurring_dues_prior,
       if(recurring_dues_prior > 0, recurring_dues::DOUBLE / recurring_dues_prior - 1, NULL)
           AS recurring_growth,
       sum(d.sold)::DECIMAL(28, 2) AS new_dues,
       sum(p.sold)::DECIMAL(28, 2) AS new_dues_prior,
       if(new_dues_prior > 0, new_dues::DOUBLE / new_dues_prior - 1, NULL) AS new_growth
FROM dues d
JOIN dues p ON p.sk_location = d.sk_location AND date_diff('month', p.month_end, d.month_end) = 12
WHERE d.month_end <= DATE '2026-05-31'
  AND 13 = (SELECT count(*) FROM dues b
            WHERE b.sk_location = d.sk_location AND b.month_end BETWEEN p.month_end AND d.month_end)
GROUP BY d.month_end
