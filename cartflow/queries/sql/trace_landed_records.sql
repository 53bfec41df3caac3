-- What became of each record of the batch files.
WITH merged AS MATERIALIZED ${loaded_main},
compared AS (
    SELECT file_path, record_position, modified_at, staged.record.cart_id, kept.record IS NOT NULL AS is_merged
    FROM (
        SELECT file_path, record_position, struct_pack(*COLUMNS(* EXCLUDE (file_path, record_position))) AS record
        FROM ${stream_file_ingest}
    ) staged
    JOIN landed_files USING (file_path)
    LEFT JOIN (SELECT struct_pack(*COLUMNS(* EXCLUDE (first_loaded_at, last_updated_at))) AS record FROM merged) kept
        ON kept.record IS NOT DISTINCT FROM staged.record
)
SELECT file_path, record_position, cart_id,
    CASE WHEN cart_id IS NULL THEN 'no_key'
        WHEN NOT is_merged THEN 'superseded'
        WHEN row_number() OVER (PARTITION BY cart_id, is_merged ORDER BY modified_at, file_path, record_position) > 1
            THEN 'duplicate'
        WHEN NOT has_valid_data THEN 'invalid'
        ELSE 'reported' END AS fate,
    if(fate = 'reported', transaction_date, NULL) AS summary_date
FROM compared LEFT JOIN (WITH main_cart_events AS (FROM merged) FROM ${cleaned_carts}) USING (cart_id)
UNION ALL
SELECT file_path, unnest(if(records IS NULL, [0], generate_series(1, records)))::INTEGER, NULL, 'rejected', NULL
FROM ${batch_file_check}
WHERE verdict IN ('malformed', 'bad_values')
