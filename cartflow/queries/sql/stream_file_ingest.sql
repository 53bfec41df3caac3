-- The typed records of the files without faults.
SELECT file_path, record_position, unnest(json_transform(record, '{
    "cart_id": "BIGINT", "user_id": "BIGINT", "total_products": "INTEGER", "total_quantity": "INTEGER",
    "cart_value": "DECIMAL(18, 2)", "product_count": "INTEGER", "avg_product_price": "DECIMAL(18, 2)",
    "user_name": "VARCHAR", "user_age": "DOUBLE", "user_gender": "VARCHAR", "device_type": "VARCHAR",
    "session_duration_minutes": "INTEGER", "event_timestamp": "TIMESTAMP", "abandoned": "BOOLEAN",
    "abandonment_reason": "VARCHAR", "cart_size_category": "VARCHAR", "primary_category": "VARCHAR",
    "revenue": "DECIMAL(18, 2)", "potential_revenue": "DECIMAL(18, 2)"
}'))
FROM ${batch_records} ANTI JOIN ${quarantine_bad_records} USING (file_path)
