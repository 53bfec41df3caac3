-- Valid carts per age band and gender. The bands are ten years wide and open at both ends.
SELECT
    if(user_age IS NULL, 'Unknown', ['18-24', '25-34', '35-44', '45+'][(least(greatest(user_age, 15), 45) - 5) // 10])
        AS age_group,
    user_gender,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS completed_carts,
    (((total_carts - completed_carts) * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(revenue) AS total_revenue,
    avg(cart_value) AS avg_cart_value
FROM ${valid_carts}
GROUP BY 1, 2
