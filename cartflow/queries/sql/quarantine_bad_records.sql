-- Each faulty field and each malformed file. `size` is a length for text and a bound for numbers.
WITH declared AS (
    SELECT unnest(names) AS field_name, kind, size FROM (VALUES
        (['cart_id', 'user_id'], 'integer', 2 ** 63),
        (['total_products', 'total_quantity', 'product_count', 'session_duration_minutes'], 'integer', 2 ** 31),
        (['cart_value', 'avg_product_price', 'revenue', 'potential_revenue'], 'money', NULL),
        (['user_age'], 'number', NULL),
        (['event_timestamp'], 'time', NULL),
        (['abandoned'], 'boolean', NULL),
        (['user_gender'], 'text', 20),
        (['device_type', 'cart_size_category'], 'text', 50),
        (['user_name', 'primary_category'], 'text', 100),
        (['abandonment_reason'], 'text', 255)
    ) fields(names, kind, size)
), delivered AS (
    SELECT *, json_extract(record, field_name)::VARCHAR AS literal, literal ->> '$' AS text
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM ${batch_records}) JOIN declared USING (field_name)
), judged AS (
    SELECT *, CASE kind
        WHEN 'integer' THEN try_cast(literal AS DOUBLE) % 1 = 0
            AND try_cast(literal AS HUGEINT) BETWEEN -size::HUGEINT AND size::HUGEINT - 1
        WHEN 'money' THEN try_cast(literal AS DECIMAL(18, 2)) IS NOT NULL
        WHEN 'number' THEN isfinite(try_cast(literal AS DOUBLE))
        WHEN 'boolean' THEN literal IN ('true', 'false')
        WHEN 'time' THEN try_cast(text AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?')
        ELSE starts_with(literal, '"') END IS TRUE AS fits
    FROM delivered
    WHERE literal <> 'null'
)
SELECT file_path, record_position, field_name, if(fits, 'too_long', 'bad_type') AS problem
FROM judged
WHERE NOT fits OR (kind = 'text' AND length(text) > size)
UNION ALL
SELECT file_path, 0, 'body', 'malformed' FROM ${batch_files} WHERE records IS NULL
