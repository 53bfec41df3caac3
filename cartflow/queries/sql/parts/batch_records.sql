-- The records of well-formed batch files, with the early time field standing in where it is needed.
SELECT file_path, record_position,
    if((record ->> 'event_timestamp') IS NULL,
        json_merge_patch(record, json_object('event_timestamp', record -> 'timestamp')), record) AS record
FROM (
    SELECT file_path, generate_subscripts(records, 1)::INTEGER AS record_position, unnest(records) AS record
    FROM ${batch_files}
)
