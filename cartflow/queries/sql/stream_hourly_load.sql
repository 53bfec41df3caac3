-- The daily summary after every cart has kept the latest of its stored and its landed records.
WITH cart_events AS (SELECT *, NULL AS batch_id FROM ${copy_files_to_staging}),
merged AS MATERIALIZED ${upsert_newest_wins}
FROM (WITH main_cart_events AS (FROM merged) FROM ${daily_summary})
