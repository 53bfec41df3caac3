-- The daily summary after merging the accepted records.
WITH merged AS MATERIALIZED ${loaded_main}
FROM (WITH main_cart_events AS (FROM merged) FROM ${daily_summary})
