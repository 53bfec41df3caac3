-- Product pairs in at least three baskets, by brute force.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS own_baskets FROM ${basket_items})
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS baskets,
    count(*) FILTER (a.abandoned) AS abandoned_baskets,
    ((abandoned_baskets * 100000 // baskets) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    baskets * (SELECT count(DISTINCT cart_id) FROM items) / any_value(a.own_baskets * b.own_baskets) AS lift
FROM items a JOIN items b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING baskets >= 3
