-- Raw carts by the share of their list value that is taken off.
WITH catalog AS (
    FROM shop_products QUALIFY entry_no = max(entry_no) OVER (PARTITION BY product_id)
), lines AS (
    SELECT cart, abandoned, unnest(products, recursive := true)
    FROM (SELECT row_number() OVER () AS cart, * FROM raw_carts WHERE abandoned IS NOT NULL)
), carts AS (
    SELECT abandoned, sum(price::DECIMAL(20, 2) * quantity) AS list_value,
        ifnull(sum(price::DECIMAL(20, 2) * quantity * discount_percentage * 0.01), 0) AS saved
    FROM lines JOIN catalog ON id = product_id
    GROUP BY cart, abandoned
    HAVING list_value > 0
)
SELECT CASE
        WHEN saved < 0.05 * list_value THEN 'under 5%'
        WHEN saved < 0.10 * list_value THEN '5-10%'
        WHEN saved < 0.15 * list_value THEN '10-15%'
        WHEN saved < 0.20 * list_value THEN '15-20%'
        ELSE '20%+'
    END AS discount_depth,
    count(*) AS total_carts, count(*) FILTER (abandoned) AS abandoned_carts,
    ((20000 * abandoned_carts + total_carts) // (2 * total_carts) * 0.01)::DECIMAL(5, 2) AS abandonment_rate,
    sum(if(abandoned, 0, list_value - saved))::DECIMAL(38, 2) AS revenue,
    sum(if(abandoned, 0, saved))::DECIMAL(38, 2) AS discount_given
FROM carts
GROUP BY discount_depth
