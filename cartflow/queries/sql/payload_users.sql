-- The last fetched entry of each user.
SELECT * EXCLUDE (payload_id, entry_position), count(*) OVER (PARTITION BY user_id) AS entries
FROM ${fetched_users}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at, payload_id, entry_position) = entries
