-- The rows of recurring_dues_forecast, without their forecasts.
WITH horizon AS (
    SELECT DISTINCT sk_location, last_day(make_date(2026, unnest(range(3, 9)), 1)) AS month_end
    FROM $recurring_and_new_dues known
    WHERE known.month_end <= DATE '2026-02-28'
)
SELECT sk_location, month_end,
       if(month_end <= DATE '2026-05-31', coalesce(recurring_dues_collected, 0), NULL) AS actual
FROM horizon LEFT JOIN $recurring_and_new_dues USING (sk_location, month_end)
