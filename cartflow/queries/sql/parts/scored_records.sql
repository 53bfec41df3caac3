-- Each raw cart as a record with its risk, timed at its uncut batch time.
WITH shoppers AS (FROM shop_users QUALIFY entry_no = max(entry_no) OVER (PARTITION BY user_id))
SELECT cart_id, user_id, total_products, total_quantity, cart_value, product_count, avg_product_price,
    coalesce(first_name || ' ' || last_name, first_name, last_name, 'Unknown') AS user_name,
    age::DOUBLE AS user_age, gender AS user_gender, device_type, session_duration_minutes,
    batch_time AS event_timestamp, abandoned,
    if(abandoned, abandonment_reason, NULL) AS abandonment_reason,
    cart_size_category, primary_category,
    if(abandoned, 0, cart_value)::DECIMAL(18, 2) AS revenue,
    if(abandoned, cart_value, 0)::DECIMAL(18, 2) AS potential_revenue,
    risk_score
FROM ${valued_carts} LEFT JOIN shoppers USING (user_id)
