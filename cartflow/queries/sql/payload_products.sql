-- Fetched products. Casting a value's JSON text, quotes included, accepts numbers only.
SELECT payload_id, entry_position, fetched_at,
    try_cast((entry -> 'id')::VARCHAR AS BIGINT) AS product_id,
    try_cast((entry -> 'price')::VARCHAR AS DECIMAL(10, 2)) AS price,
    try_cast((entry -> 'discountPercentage')::VARCHAR AS DECIMAL(5, 2)) AS discount_percentage,
    if(json_type(entry, 'category') = 'VARCHAR', entry ->> 'category', 'Unknown') AS category,
    (ifnull(price, 0)::DECIMAL(24, 2) * (100 - ifnull(discount_percentage, 0)) * 0.01)::DECIMAL(18, 6)
        AS discounted_price
FROM ${page_entries}
WHERE endpoint = 'products'
