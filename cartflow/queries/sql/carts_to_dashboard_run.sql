-- The headline figures after merging the exported records.
WITH cart_events AS (
    SELECT *, TIMESTAMP '2025-07-01' AS staging_load_date, NULL AS batch_id FROM ${hourly_batch_export}
), merged AS MATERIALIZED ${upsert_main_carts}
FROM (WITH main_cart_events AS (FROM merged) FROM ${executive_summary})
