-- The distinct events of all batches.
SELECT DISTINCT batch_id, * EXCLUDE (batch_id, staging_load_date) FROM cart_events WHERE cart_id IS NOT NULL
