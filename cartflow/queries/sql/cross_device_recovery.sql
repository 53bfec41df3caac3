-- Abandoned carts by their own device and that of the purchase that followed.
WITH pairs AS (
    SELECT own.device_type, bought.device_type AS recovery_device_type,
        count(*) FILTER (NOT is_open) AS abandoned_carts, count(*) FILTER (is_open) AS open_carts,
        sum(abandoned_carts) OVER (PARTITION BY own.device_type)::BIGINT AS of_device,
        sum(if(is_open, 0, lost_revenue)) AS lost_revenue
    FROM ${recoveries} linked
    JOIN ${cleaned_carts} own ON own.cart_id = linked.cart_id
    LEFT JOIN ${cleaned_carts} bought ON bought.cart_id = recovery_cart_id
    GROUP BY own.device_type, bought.device_type
)
SELECT device_type, recovery_device_type, abandoned_carts, open_carts,
    ((20000 * abandoned_carts + of_device) // nullif(2 * of_device, 0) * 0.01)::DECIMAL(5, 2) AS percentage_of_device,
    lost_revenue
FROM pairs
