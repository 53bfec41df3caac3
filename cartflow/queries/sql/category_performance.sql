-- The category table. Quotients are taken in whole thousandths, which round to cents as the exact ones do.
SELECT category_group, primary_category,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS completed_carts,
    total_carts - completed_carts AS abandoned_carts,
    ((abandoned_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(revenue)::DECIMAL(18, 2) AS total_revenue,
    sum(c.potential_revenue)::DECIMAL(18, 2) AS potential_revenue,
    sum(if(abandoned, c.potential_revenue, 0))::DECIMAL(18, 2) AS lost_revenue,
    (((sum(revenue) * 1000)::HUGEINT // nullif(completed_carts, 0)) * 0.001)::DECIMAL(18, 2)
        AS revenue_per_completed_cart,
    ((sum(total_products) * 1000 // total_carts) * 0.001)::DECIMAL(10, 2) AS avg_products_per_cart,
    (((sum(c.avg_product_price) * 1000)::HUGEINT // count(c.avg_product_price)) * 0.001)::DECIMAL(18, 2)
        AS avg_product_price,
    ((sum(session_duration_minutes) * 1000 // count(session_duration_minutes)) * 0.001)::DECIMAL(10, 2)
        AS avg_session_duration,
    any_value(load_date) AS load_date
FROM ${valid_carts} c
GROUP BY 1, 2
