-- Abandoned carts with their recoveries, and whether their week was still open when the latest cart came.
SELECT *, abandoned_at + INTERVAL 168 HOUR > (SELECT max(cart_time) FROM ${valid_carts} WHERE user_id IS NOT NULL)
    AS is_open
FROM ${abandoned_cart_recovery}
