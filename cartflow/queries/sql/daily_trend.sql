-- Valid carts day by day.
SELECT transaction_date,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS completed_carts,
    total_carts - completed_carts AS abandoned_carts,
    ((abandoned_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(revenue) AS daily_revenue,
    sum(potential_revenue) AS daily_lost_revenue,
    avg(cart_value) AS avg_cart_value,
    avg(session_duration_minutes) AS avg_session_duration
FROM ${valid_carts}
GROUP BY 1
