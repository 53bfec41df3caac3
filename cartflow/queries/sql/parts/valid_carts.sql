-- The cleaned carts that reports count, with their exact time.
SELECT cleaned.*, coalesce(main.event_timestamp, main.first_loaded_at) AS cart_time
FROM ${cleaned_carts} cleaned JOIN main_cart_events main USING (cart_id)
WHERE has_valid_data
