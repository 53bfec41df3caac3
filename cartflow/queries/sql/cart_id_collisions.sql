-- Cart ids with several users, from each user's latest record.
WITH candidates AS (FROM ${pooled_records} WHERE user_id IS NOT NULL),
per_user AS (
    SELECT cart_id, user_id, bool_or(in_main) AS in_main, arg_max(ifnull(cart_value, 0), recency) AS cart_value,
        max(recency) = max(max(recency)) OVER (PARTITION BY cart_id) AS survives
    FROM ${ranked_candidates}
    GROUP BY cart_id, user_id
)
SELECT cart_id, list(user_id ORDER BY user_id) AS user_ids, bool_or(in_main) AS in_main,
    max(user_id) FILTER (survives) AS surviving_user_id,
    sum(cart_value) FILTER (NOT survives) AS overwritten_value
FROM per_user
GROUP BY cart_id
HAVING count(*) > 1
