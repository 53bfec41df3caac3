-- Each product with all products that it reaches over links.
WITH RECURSIVE products AS (SELECT product_id, count(*) AS n FROM ${basket_items} GROUP BY ALL),
links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM ${product_pair_abandonment}
    JOIN products a ON a.product_id = product_a
    JOIN products b ON b.product_id = product_b
    WHERE 10 * baskets >= a.n + b.n - baskets
), reach(product_id, reached) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT product_id, target FROM reach JOIN links ON source = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE source = product_id) AS links
FROM reach
GROUP BY product_id
