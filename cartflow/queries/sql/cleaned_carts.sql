-- Every stored cart, cleaned.
WITH judged AS (
    SELECT *,
        coalesce(event_timestamp, first_loaded_at) AS cart_time,
        coalesce(lower(user_name) <> 'unknown', false) AS has_name,
        coalesce(lower(primary_category) <> 'unknown', false) AS has_category
    FROM main_cart_events
)
SELECT cart_id, user_id,
    if(has_name, user_name, 'Guest User') AS user_name,
    try_cast(round(user_age) AS INTEGER) AS user_age,
    ifnull(user_gender, 'Unknown') AS user_gender,
    has_name AS is_registered_user,
    total_products, total_quantity, cart_value, product_count, avg_product_price,
    ifnull(device_type, 'Unknown') AS device_type,
    session_duration_minutes, event_timestamp,
    cart_time::DATE AS transaction_date,
    hour(cart_time)::INTEGER AS transaction_hour,
    dayname(cart_time) AS day_of_week,
    isodow(cart_time) > 5 AS is_weekend,
    c.abandoned IS TRUE AS abandoned,
    c.abandonment_reason,
    if(c.abandoned, reasons.abandonment_category, 'Completed Cart') AS abandonment_category,
    ifnull(cart_size_category, 'Unknown') AS cart_size_category,
    categories.primary_category, categories.category_group,
    ifnull(revenue, 0)::DECIMAL(18, 2) AS revenue,
    ifnull(potential_revenue, 0)::DECIMAL(18, 2) AS potential_revenue,
    (cart_value > 0 AND product_count > 0 AND total_products > 0) IS TRUE AS has_valid_data,
    (20 * len(list_filter(
        [has_name, c.user_age IS NOT NULL, cart_value > 0, product_count > 0, has_category],
        lambda passed: passed
    )))::INTEGER AS data_quality_score,
    TIMESTAMP '2025-07-01' AS load_date
FROM judged c
LEFT JOIN ${reason_category_map} reasons ON reasons.abandonment_reason IS NOT DISTINCT FROM c.abandonment_reason
JOIN ${category_group_map} categories ON categories.stored_category IS NOT DISTINCT FROM c.primary_category
