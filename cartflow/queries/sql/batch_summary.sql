-- The staged rows of each batch, as delivered.
SELECT batch_id, count(*) AS total_carts, count(DISTINCT cart_id) AS unique_cart_ids,
    ((count(*) FILTER (abandoned) * 10000 // nullif(count(abandoned), 0)) * 0.01)::DECIMAL(4, 1) AS abandonment_rate,
    ifnull(sum(revenue), 0) AS total_revenue,
    ifnull(sum(potential_revenue), 0) AS lost_revenue,
    ifnull(list(cart_id ORDER BY cart_id) FILTER (cart_id IS NOT NULL), []) AS cart_ids
FROM cart_events
WHERE batch_id IS NOT NULL
GROUP BY 1
