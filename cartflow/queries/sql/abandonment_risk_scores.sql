-- The risk of each raw cart.
SELECT cart_id, batch_time, high_value, many_units, on_mobile, risk_score FROM ${valued_carts}
