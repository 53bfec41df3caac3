-- The latest staged record of each batch and cart.
WITH candidates AS (FROM cart_events)
SELECT batch_id, * EXCLUDE (batch_id, staging_load_date, recency),
    count(*) OVER pair AS deliveries,
    min(staging_load_date) OVER pair AS first_staged_at,
    max(staging_load_date) OVER pair AS last_staged_at
FROM ${ranked_candidates}
WINDOW pair AS (PARTITION BY batch_id, cart_id)
QUALIFY recency = max(recency) OVER pair
