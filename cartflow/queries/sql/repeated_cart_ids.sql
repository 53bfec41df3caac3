-- The staged cart ids that could not serve as a key.
SELECT cart_id, count(*) AS row_count
FROM cart_events
GROUP BY cart_id
HAVING cart_id IS NULL OR row_count > 1
