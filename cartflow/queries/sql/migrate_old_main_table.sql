-- The old table with both load times set by the first migration.
SELECT *, TIMESTAMP '2025-07-01' AS first_loaded_at, TIMESTAMP '2025-07-01' AS last_updated_at
FROM old_main_cart_events
