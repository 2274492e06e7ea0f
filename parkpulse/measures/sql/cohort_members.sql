-- cycles is the number of 33-day billing cycles that the row outlasted; an open row outlasts all.
SELECT *, last_day(joined) AS month_end,
       if(ended IS NULL, 'infinity'::DOUBLE, floor((cancel_days - 1.0) / 33)) AS cycles
FROM $park_memberships
WHERE joined IS NOT NULL AND NOT upgraded
