-- The rows of `candidates`, numbered so that the latest record has the highest recency.
SELECT *, row_number() OVER (ORDER BY
    event_timestamp NULLS FIRST, staging_load_date, user_id NULLS FIRST, total_products NULLS FIRST,
    total_quantity NULLS FIRST, cart_value NULLS FIRST, product_count NULLS FIRST, avg_product_price NULLS FIRST,
    user_name NULLS FIRST, user_age NULLS FIRST, user_gender NULLS FIRST, device_type NULLS FIRST,
    session_duration_minutes NULLS FIRST, abandoned NULLS FIRST, abandonment_reason NULLS FIRST,
    cart_size_category NULLS FIRST, primary_category NULLS FIRST, revenue NULLS FIRST, potential_revenue NULLS FIRST
) AS recency
FROM candidates
WHERE cart_id IS NOT NULL
