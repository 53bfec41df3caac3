-- Valid carts per category that has a reporting group.
SELECT category_group, primary_category,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS completed_carts,
    (((total_carts - completed_carts) * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(revenue) AS total_revenue,
    sum(potential_revenue) AS lost_revenue,
    avg(cart_value) AS avg_cart_value,
    avg(avg_product_price) AS avg_product_price,
    total_revenue::DOUBLE / nullif(completed_carts, 0) AS revenue_per_completed_cart
FROM ${valid_carts}
GROUP BY 1, 2
HAVING category_group <> 'Other'
