-- Each shopper's totals. A run ends at a cart and starts after the last purchase before it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cart_time, cart_id) AS place,
        count(*) OVER (PARTITION BY user_id, device_type) AS device_uses
    FROM ${valid_carts}
    WHERE user_id IS NOT NULL
), runs AS (
    SELECT *, place - max(if(abandoned, 0, place)) OVER (PARTITION BY user_id ORDER BY place) AS run FROM numbered
)
SELECT user_id, count(*) AS total_carts, count(*) FILTER (abandoned) AS abandoned_carts,
    sum(if(abandoned, 0, revenue)) AS total_revenue,
    sum(if(abandoned, potential_revenue, 0)) AS lost_revenue,
    min(cart_time) AS first_cart_at, max(cart_time) AS last_cart_at,
    first(device_type ORDER BY device_uses DESC, device_type) AS usual_device,
    max(run) AS longest_abandoned_run
FROM runs
GROUP BY user_id
