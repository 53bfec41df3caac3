-- The lines of the fetched carts, with position 0 for a cart without any.
WITH lines AS (
    SELECT *, unnest(if(len(products) > 0, generate_series(1, len(products)), [0]))::INTEGER AS line_position
    FROM ${fetched_carts}
)
SELECT payload_id, entry_position AS cart_position, line_position, cart_id, user_id,
    products[line_position].id AS product_id, ifnull(products[line_position].quantity, 0) AS quantity
FROM lines
