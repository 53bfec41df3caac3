-- Fetched users that have an id.
SELECT try_cast((entry -> 'id')::VARCHAR AS BIGINT) AS user_id,
    if(json_type(entry, 'firstName') = 'VARCHAR', entry ->> 'firstName', NULL) AS first_name,
    if(json_type(entry, 'lastName') = 'VARCHAR', entry ->> 'lastName', NULL) AS last_name,
    try_cast((entry -> 'age')::VARCHAR AS INTEGER) AS age,
    if(json_type(entry, 'gender') = 'VARCHAR', entry ->> 'gender', NULL) AS gender,
    fetched_at, payload_id, entry_position
FROM ${page_entries}
WHERE endpoint = 'users' AND user_id IS NOT NULL
