-- Staged and stored records together.
SELECT * EXCLUDE (batch_id), staging_load_date AS first_loaded_at, false AS in_main FROM cart_events
UNION ALL BY NAME
SELECT * RENAME (last_updated_at AS staging_load_date), true AS in_main FROM main_cart_events
