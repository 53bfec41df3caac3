-- The daily summary. Quotients are taken in whole thousandths, which round to cents as the exact ones do.
SELECT transaction_date AS summary_date,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS total_completed_carts,
    count(*) FILTER (abandoned) AS total_abandoned_carts,
    ((total_abandoned_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    ((total_completed_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS completion_rate,
    sum(revenue)::DECIMAL(18, 2) AS total_revenue,
    (sum(revenue) + sum(potential_revenue))::DECIMAL(18, 2) AS total_potential_revenue,
    sum(if(abandoned, potential_revenue, 0))::DECIMAL(18, 2) AS lost_revenue,
    (((sum(cart_value) * 1000)::HUGEINT // total_carts) * 0.001)::DECIMAL(18, 2) AS avg_cart_value,
    (((sum(cart_value) FILTER (NOT abandoned) * 1000)::HUGEINT // total_completed_carts) * 0.001)::DECIMAL(18, 2)
        AS avg_completed_cart_value,
    count(DISTINCT user_id) AS total_users,
    count(*) FILTER (is_registered_user) AS registered_user_carts,
    total_carts - registered_user_carts AS guest_user_carts,
    ((sum(session_duration_minutes) * 1000 // count(session_duration_minutes)) * 0.001)::DECIMAL(10, 2)
        AS avg_session_duration,
    ((sum(total_products) * 1000 // total_carts) * 0.001)::DECIMAL(10, 2) AS avg_products_per_cart,
    any_value(load_date) AS load_date
FROM ${valid_carts}
GROUP BY summary_date
