-- The main table after every cart has kept the latest of all its records.
WITH candidates AS ${pooled_records}
SELECT * EXCLUDE (staging_load_date, first_loaded_at, in_main, recency),
    min(first_loaded_at) OVER cart AS first_loaded_at,
    staging_load_date AS last_updated_at
FROM ${ranked_candidates}
WINDOW cart AS (PARTITION BY cart_id)
QUALIFY recency = max(recency) OVER cart
