-- Each shopper's last cart, where it is abandoned, with the carts since the last purchase.
WITH open AS (
    FROM ${valid_carts}
    WHERE user_id IS NOT NULL
    QUALIFY bool_and(abandoned) OVER (PARTITION BY user_id ORDER BY cart_time DESC, cart_id DESC)
)
SELECT user_id, cart_id, user_name, cart_time AS abandoned_at, abandonment_category,
    count(*) OVER shopper AS open_carts,
    sum(potential_revenue) OVER shopper AS open_value,
    ifnull(follow_up, 'Generic follow-up email') AS recommended_action
FROM open LEFT JOIN ${follow_ups} USING (abandonment_category)
WINDOW shopper AS (PARTITION BY user_id)
QUALIFY row_number() OVER (shopper ORDER BY cart_time DESC, cart_id DESC) = 1 AND is_registered_user
