-- Each category's ten products with the most valuable abandoned lines.
WITH totals AS (
    SELECT category, product_id,
        ifnull(sum(quantity), 0)::BIGINT AS carted_units,
        ifnull(sum(quantity) FILTER (abandoned), 0)::BIGINT AS abandoned_units,
        ifnull(sum(unit_price * quantity) FILTER (abandoned), 0)::DECIMAL(38, 2) AS lost_revenue
    FROM (SELECT abandoned, unnest(products, recursive := true) FROM raw_carts)
    JOIN ${current_prices} ON product_id = id
    GROUP BY ALL
    HAVING bool_or(abandoned)
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY lost_revenue DESC, product_id))::INTEGER AS product_rank,
    * EXCLUDE (category)
FROM totals
QUALIFY product_rank <= 10
