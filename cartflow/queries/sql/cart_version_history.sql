-- One version per cart and event time, chained in time.
WITH candidates AS (FROM ${pooled_records} WHERE event_timestamp IS NOT NULL),
versions AS (
    SELECT cart_id, event_timestamp AS valid_from, user_id, cart_value, abandoned IS TRUE AS abandoned
    FROM ${ranked_candidates}
    QUALIFY recency = max(recency) OVER (PARTITION BY cart_id, event_timestamp)
)
SELECT cart_id, row_number() OVER w AS version_no, valid_from, lead(valid_from) OVER w AS valid_to,
    user_id, cart_value, abandoned,
    CASE abandoned::INTEGER - lag(abandoned::INTEGER) OVER w
        WHEN 0 THEN 'same' WHEN 1 THEN 'lapsed' WHEN -1 THEN 'recovered' ELSE 'first' END AS transition
FROM versions
WINDOW w AS (PARTITION BY cart_id ORDER BY valid_from)
