-- The main table after merging the accepted records of the landed files.
WITH cart_events AS (SELECT *, NULL AS batch_id FROM ${copy_files_to_staging})
FROM ${upsert_main_carts}
