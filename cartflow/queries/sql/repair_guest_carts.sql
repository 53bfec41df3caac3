-- Every cart's shopper after guests' carts have taken the feed's details.
WITH shoppers AS (
    SELECT user_id, concat_ws(' ', first_name, last_name) AS name, age::DOUBLE AS age, gender
    FROM shop_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY entry_no DESC) = 1
        AND coalesce(first_name, last_name) IS NOT NULL AND lower(name) <> 'unknown'
), repairs AS (
    SELECT carts.* REPLACE (
        name AS user_name, age AS user_age, gender AS user_gender, TIMESTAMP '2025-07-01' AS last_updated_at
    )
    FROM main_cart_events carts JOIN shoppers USING (user_id)
    WHERE lower(ifnull(carts.user_name, 'Unknown')) = 'unknown'
), repaired AS MATERIALIZED (
    FROM repairs UNION ALL FROM main_cart_events ANTI JOIN repairs USING (cart_id)
)
SELECT cart_id, kept.user_id, kept.user_name, kept.user_age, kept.user_gender, first_loaded_at, last_updated_at,
    is_registered_user, data_quality_score
FROM repaired kept JOIN (WITH main_cart_events AS (FROM repaired) FROM ${cleaned_carts}) USING (cart_id)
