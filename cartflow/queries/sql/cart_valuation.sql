-- The figures of each raw cart.
SELECT cart_id, batch_time, cart_value, product_count, avg_product_price, cart_size_category, primary_category
FROM ${valued_carts}
