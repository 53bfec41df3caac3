-- The reason table. Quotients are taken in whole thousandths, which round to cents as the exact ones do.
WITH taken AS (FROM ${valid_carts} WHERE abandoned)
SELECT abandonment_category,
    count(*) AS total_abandoned_carts,
    ((count(*) * 100000 // (SELECT count(*) FROM taken)) * 0.001)::DECIMAL(5, 2) AS percentage_of_abandonments,
    sum(potential_revenue)::DECIMAL(18, 2) AS total_lost_revenue,
    (((sum(potential_revenue) * 1000)::HUGEINT // count(*)) * 0.001)::DECIMAL(18, 2) AS avg_lost_cart_value,
    ((sum(total_products) * 1000 // count(*)) * 0.001)::DECIMAL(10, 2) AS avg_products_in_cart,
    ((sum(session_duration_minutes) * 1000 // count(session_duration_minutes)) * 0.001)::DECIMAL(10, 2)
        AS avg_session_duration,
    count(*) FILTER (device_type ILIKE 'mobile') AS mobile_count,
    count(*) FILTER (device_type ILIKE 'desktop') AS desktop_count,
    count(*) FILTER (device_type ILIKE 'tablet') AS tablet_count,
    count(*) FILTER (is_registered_user) AS registered_user_carts,
    count(*) - registered_user_carts AS guest_user_carts,
    any_value(load_date) AS load_date
FROM taken
GROUP BY 1
