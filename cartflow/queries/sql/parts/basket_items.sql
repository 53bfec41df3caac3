-- The distinct products under each cart id.
SELECT DISTINCT cart_id, id AS product_id, cart_id IN (SELECT cart_id FROM raw_carts WHERE abandoned) AS abandoned
FROM (SELECT cart_id, unnest(products).id AS id FROM raw_carts)
WHERE id IS NOT NULL
