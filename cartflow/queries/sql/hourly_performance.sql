-- Valid carts per hour of the day.
SELECT transaction_hour,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS completed_carts,
    total_carts - completed_carts AS abandoned_carts,
    ((abandoned_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(revenue) AS revenue,
    avg(session_duration_minutes) AS avg_session_duration
FROM ${valid_carts}
GROUP BY 1
