-- Carts by their user's cohort and the weeks since.
WITH carts AS (
    SELECT *, date_trunc('week', first(cart_time) OVER w)::DATE AS cohort_week,
        first(abandoned) OVER w AS first_abandoned
    FROM ${valid_carts}
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY cart_time, cart_id)
), cohorts AS (
    SELECT cohort_week, first_abandoned, count(DISTINCT user_id) AS cohort_users FROM carts GROUP BY ALL
)
SELECT cohort_week, first_abandoned, ((transaction_date - cohort_week) // 7)::INTEGER AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (NOT abandoned) AS buying_users,
    sum(if(abandoned, 0, revenue)) AS revenue
FROM carts JOIN cohorts USING (cohort_week, first_abandoned)
GROUP BY ALL
