-- Ids that carts name and the feeds lack.
WITH mentions AS (
    SELECT 'product' AS kind, unnest(products).id AS missing_id, cart_id, batch_time FROM raw_carts
    UNION ALL SELECT 'user', user_id, cart_id, batch_time FROM raw_carts
), listed(kind, missing_id) AS (
    SELECT 'product', product_id FROM shop_products UNION SELECT 'user', user_id FROM shop_users
)
SELECT kind, missing_id, count(*) AS mentions, count(DISTINCT cart_id) AS carts,
    min(batch_time) AS first_batch, max(batch_time) AS last_batch
FROM mentions ANTI JOIN listed USING (kind, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
