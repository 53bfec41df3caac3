-- Each abandoned cart with the first later purchase of its user, if that is within a week.
WITH carts AS (FROM ${valid_carts} WHERE user_id IS NOT NULL),
purchases AS (
    FROM carts WHERE NOT abandoned QUALIFY cart_id = min(cart_id) OVER (PARTITION BY user_id, cart_time)
), recoveries AS (
    SELECT c.cart_id, p.cart_id AS recovery_cart_id, p.cart_time AS recovered_at, p.revenue AS recovery_revenue
    FROM carts c ASOF JOIN purchases p ON c.user_id = p.user_id AND c.cart_time < p.cart_time
    WHERE p.cart_time <= c.cart_time + INTERVAL 168 HOUR
)
SELECT cart_id, user_id, cart_time AS abandoned_at, potential_revenue AS lost_revenue,
    recovery_cart_id, recovered_at, recovery_revenue
FROM carts LEFT JOIN recoveries USING (cart_id)
WHERE abandoned
