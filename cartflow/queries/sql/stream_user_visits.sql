-- Each user's events, cut wherever more than thirty minutes pass.
WITH events AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
    FROM cart_events
    WHERE user_id IS NOT NULL AND cart_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM events
)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
    count(DISTINCT cart_id) AS carts, bool_or(abandoned IS NOT TRUE) AS purchased
FROM numbered
GROUP BY user_id, visit
