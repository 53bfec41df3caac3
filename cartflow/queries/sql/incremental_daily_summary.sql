-- A full rebuild of the daily summary from the final main table.
WITH merged AS MATERIALIZED ${upsert_newest_wins}
FROM (WITH main_cart_events AS (FROM merged) SELECT * EXCLUDE (load_date) FROM ${daily_summary})
