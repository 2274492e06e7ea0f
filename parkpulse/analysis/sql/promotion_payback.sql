WITH memberships AS (
    SELECT * FROM $park_memberships WHERE sk_ticket IS NOT NULL AND joined IS NOT NULL
), plans AS (
    SELECT sk_product, sum(recurr_avg_dues) AS plan_dues, count(*) AS plan_rows
    FROM memberships
    WHERE recurr_avg_dues > 0
    GROUP BY sk_product
), tickets AS (
    SELECT last_day(min(joined)) AS cohort_month,
           min(sk_product) AS sk_product,
           min(pay_initial)::DECIMAL(28, 2) AS price,
           max(recurr_avg_dues::DECIMAL(28, 2) * recurr_pay_count) AS recurring,
           bool_or(ended IS NOT NULL AND cancel_days <= 33) AS left_early
    FROM memberships
    WHERE NOT upgraded
    GROUP BY sk_ticket
)
SELECT cohort_month,
       CASE price * 2 * plan_rows < plan_dues
           WHEN true THEN 'promotion' WHEN false THEN 'full_price' ELSE 'unknown' END AS offer,
       count(*) AS members,
       CASE WHEN cohort_month + 33 <= DATE '2026-06-15'
           THEN count(*) FILTER (left_early) END AS churn_first_month,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS initial_dues,
       coalesce(sum(recurring), 0)::DECIMAL(28, 2) AS recurring_dues,
       (initial_dues + recurring_dues)::DOUBLE / members AS dues_per_member
FROM tickets LEFT JOIN plans USING (sk_product)
GROUP BY cohort_month, offer
