-- Fetched carts in the shape of raw carts.
SELECT payload_id, entry_position,
    try_cast((entry -> 'id')::VARCHAR AS BIGINT) AS cart_id,
    try_cast((entry -> 'userId')::VARCHAR AS BIGINT) AS user_id,
    list_transform(json_extract(entry, '$.products[*]'), lambda line: {
        id: try_cast(json_extract(line, 'id')::VARCHAR AS BIGINT),
        quantity: try_cast(json_extract(line, 'quantity')::VARCHAR AS INTEGER)
    }) AS products,
    try_cast((entry -> 'totalProducts')::VARCHAR AS INTEGER) AS total_products,
    try_cast((entry -> 'totalQuantity')::VARCHAR AS INTEGER) AS total_quantity,
    if(json_type(entry, 'deviceType') = 'VARCHAR', entry ->> 'deviceType', NULL) AS device_type,
    try_cast((entry -> 'sessionDurationMinutes')::VARCHAR AS INTEGER) AS session_duration_minutes,
    if(json_type(entry, 'abandoned') = 'BOOLEAN', (entry ->> 'abandoned') = 'true', NULL) AS abandoned,
    if(json_type(entry, 'abandonmentReason') = 'VARCHAR', entry ->> 'abandonmentReason', NULL) AS abandonment_reason,
    fetched_at - to_seconds(try_cast((entry -> 'hoursAgo')::VARCHAR AS DOUBLE) * 3600) AS batch_time
FROM ${page_entries}
WHERE endpoint = 'carts'
