-- Frequent sets grown one product at a time, each with the list of the abandoned baskets that hold it.
WITH RECURSIVE items AS (FROM ${basket_items} WHERE abandoned),
total AS (SELECT count(DISTINCT cart_id) AS n FROM items),
bundles(product_ids, holders) AS (
    SELECT [product_id], list(cart_id) FROM items GROUP BY product_id
    UNION ALL
    SELECT list_append(product_ids, product_id), list(cart_id)
    FROM (SELECT product_ids, unnest(holders) AS cart_id FROM bundles WHERE len(product_ids) < 4)
    JOIN items USING (cart_id)
    WHERE product_id > product_ids[-1]
    GROUP BY product_ids, product_id
    HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT n FROM total)
)
SELECT product_ids, len(product_ids)::INTEGER AS bundle_size, len(holders) AS abandoned_baskets,
    len(holders) / (SELECT n FROM total) AS support
FROM bundles
WHERE len(product_ids) > 1
