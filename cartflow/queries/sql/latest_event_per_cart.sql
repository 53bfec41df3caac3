-- The latest staged record of each cart.
WITH candidates AS (FROM cart_events)
SELECT * EXCLUDE (batch_id, recency)
FROM ${ranked_candidates}
QUALIFY recency = max(recency) OVER (PARTITION BY cart_id)
