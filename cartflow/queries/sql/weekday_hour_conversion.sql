-- The hours of one week, each with its valid carts.
WITH grid AS (
    SELECT dayname(t) AS day_of_week, hour(t)::INTEGER AS transaction_hour, isodow(t) > 5 AS is_weekend
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) hours(t)
)
SELECT day_of_week, transaction_hour, is_weekend,
    count(cart_id) AS total_carts,
    count(cart_id) FILTER (NOT abandoned) AS completed_carts,
    ((completed_carts * 100000 // nullif(total_carts, 0)) * 0.001)::DECIMAL(5, 2) AS conversion_rate,
    sum(if(abandoned, potential_revenue, 0)) AS lost_revenue
FROM grid LEFT JOIN ${valid_carts} USING (day_of_week, transaction_hour, is_weekend)
GROUP BY 1, 2, 3
