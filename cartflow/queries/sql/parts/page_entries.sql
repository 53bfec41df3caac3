-- The entries of every well-formed API page.
WITH pages AS (
    SELECT payload_id, endpoint, fetched_at,
        json_extract(json_extract(if(json_valid(body), body, '{}'), '$.' || endpoint), '$[*]') AS entries
    FROM api_payloads
    WHERE endpoint IN ('products', 'users', 'carts')
)
SELECT payload_id, endpoint, fetched_at, generate_subscripts(entries, 1)::INTEGER AS entry_position,
    unnest(entries) AS entry
FROM pages
