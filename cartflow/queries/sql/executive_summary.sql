-- The headline figures. Without valid carts, all but the two plain counts are null.
SELECT count(*) AS total_carts,
    sum((NOT abandoned)::INTEGER)::BIGINT AS completed_carts,
    total_carts - completed_carts AS abandoned_carts,
    ((completed_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS conversion_rate,
    ((abandoned_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(if(abandoned, 0, revenue)) AS total_revenue,
    sum(if(abandoned, potential_revenue, 0)) AS lost_revenue,
    sum(revenue) + sum(potential_revenue) AS total_potential_revenue,
    try_cast(
        ((lost_revenue * 10000000)::HUGEINT // nullif(total_potential_revenue * 100, 0)::HUGEINT) * 0.001
        AS DECIMAL(5, 2)
    ) AS revenue_loss_percentage,
    avg(cart_value) AS avg_cart_value,
    avg(cart_value) FILTER (NOT abandoned) AS avg_completed_cart_value,
    avg(cart_value) FILTER (abandoned) AS avg_abandoned_cart_value,
    count(DISTINCT user_id) AS total_unique_users,
    sum(is_registered_user::INTEGER)::BIGINT AS registered_user_carts,
    total_carts - registered_user_carts AS guest_user_carts
FROM ${valid_carts}
