-- Each raw cart with its exact total, its figures and its risk.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM raw_carts),
per_category AS (
    SELECT row_no, category, count(*) AS lines, sum(line.quantity) AS units, sum(unit_price * line.quantity) AS amount
    FROM (SELECT row_no, unnest(products) AS line FROM numbered) JOIN ${current_prices} ON product_id = line.id
    GROUP BY ALL
), per_cart AS (
    SELECT row_no, sum(units) AS units, sum(amount) AS amount, first(category ORDER BY lines DESC, category) AS category
    FROM per_category
    GROUP BY ALL
)
SELECT numbered.*,
    ifnull(amount, 0) AS total,
    total::DECIMAL(18, 2) AS cart_value,
    ifnull(units, 0)::INTEGER AS product_count,
    if(units > 0, ((total * 1000000)::HUGEINT // units) * 0.000001, 0)::DECIMAL(18, 2) AS avg_product_price,
    ['Small', 'Medium', 'Large', 'Extra Large'][1 + (total >= 100)::INT + (total >= 300)::INT + (total >= 600)::INT]
        AS cart_size_category,
    ifnull(category, 'Unknown') AS primary_category,
    total > 500 AS high_value,
    product_count > 5 AS many_units,
    (device_type = 'Mobile') IS TRUE AS on_mobile,
    least(0.95, 0.30 + 0.20 * high_value::INT + 0.15 * many_units::INT + 0.15 * on_mobile::INT)::DECIMAL(3, 2)
        AS risk_score
FROM numbered LEFT JOIN per_cart USING (row_no)
