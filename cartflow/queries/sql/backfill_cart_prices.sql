-- Each raw cart at the prices last fetched by its batch time.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM raw_carts),
prices AS (
    FROM ${payload_products}
    QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY payload_id DESC, entry_position DESC) = 1
), priced AS (
    SELECT row_no, count(*) AS lines, sum(discounted_price::DECIMAL(24, 6) * quantity) AS total
    FROM (SELECT row_no, batch_time, unnest(products, recursive := true) FROM numbered) line
    ASOF JOIN prices ON line.id = prices.product_id AND line.batch_time >= prices.fetched_at
    GROUP BY ALL
)
SELECT cart_id, batch_time, ifnull(lines, 0)::INTEGER AS priced_lines,
    (ifnull(len(products), 0) - priced_lines)::INTEGER AS unpriced_lines,
    ifnull(total, 0)::DECIMAL(18, 2) AS cart_value
FROM numbered LEFT JOIN priced USING (row_no)
