-- Valid carts per stored size band.
SELECT cart_size_category,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS completed_carts,
    total_carts - completed_carts AS abandoned_carts,
    ((abandoned_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(revenue) AS total_revenue,
    sum(potential_revenue) AS lost_revenue,
    avg(cart_value) AS avg_cart_value,
    min(cart_value) AS min_cart_value,
    max(cart_value) AS max_cart_value
FROM ${valid_carts}
GROUP BY 1
