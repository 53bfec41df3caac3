-- Every calendar day with its sums over the week and over all days up to it.
WITH days AS (
    SELECT transaction_date AS day, sum(revenue) AS won, sum(potential_revenue) AS gap
    FROM ${valid_carts}
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS transaction_date FROM days
)
SELECT transaction_date,
    sum(if(day = transaction_date, won, 0)) AS revenue,
    sum(if(day = transaction_date, gap, 0)) AS revenue_gap,
    revenue + revenue_gap AS possible_revenue,
    sum(if(day > transaction_date - 7, gap, 0)) AS gap_7d,
    100 * gap_7d::DOUBLE / nullif(sum(if(day > transaction_date - 7, won + gap, 0)), 0) AS gap_percentage_7d,
    sum(gap) AS cumulative_gap
FROM calendar JOIN days ON day <= transaction_date
GROUP BY 1
