-- The main table after every staged cart has replaced its stored row.
WITH latest AS ${latest_event_per_cart}
SELECT latest.* EXCLUDE (staging_load_date),
    ifnull(main.first_loaded_at, TIMESTAMP '2025-07-01') AS first_loaded_at,
    TIMESTAMP '2025-07-01' AS last_updated_at
FROM latest LEFT JOIN main_cart_events main USING (cart_id)
UNION ALL
FROM main_cart_events ANTI JOIN latest USING (cart_id)
