-- In cents, where medians are multiples of a quarter and so exact as doubles.
WITH daily AS (
    SELECT sk_date_record AS trading_day, sk_location,
           coalesce(sum(membership_revenue), 0)::DECIMAL(28, 2) AS dues
    FROM $park_revenue
    GROUP BY ALL
), baselines AS (
    SELECT d.*, (b.dues * 100)::DOUBLE AS cents,
           median(cents) OVER (PARTITION BY d.trading_day, d.sk_location) AS middle
    FROM daily d JOIN daily b USING (sk_location)
    WHERE d.trading_day - b.trading_day BETWEEN 1 AND 56
), spreads AS (
    SELECT trading_day, sk_location, dues, middle, median(abs(cents - middle)) AS spread
    FROM baselines
    GROUP BY ALL
    HAVING count(*) >= 14
)
SELECT trading_day, sk_location, dues,
       middle / 100 AS baseline_median, spread / 100 AS baseline_deviation
FROM spreads
WHERE spread > 0 AND abs((dues * 100)::DOUBLE - middle) > 5 * spread
