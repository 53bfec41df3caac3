-- The top-level fields of all well-formed batch files.
WITH records AS (SELECT file_path, modified_at, unnest(records) AS record FROM ${batch_files}),
fields AS (SELECT *, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind FROM records),
declared AS (SELECT column_name FROM (DESCRIBE old_main_cart_events))
SELECT field_name,
    CASE WHEN field_name IN (FROM declared) THEN 'declared'
        WHEN field_name = 'timestamp' THEN 'alias'
        ELSE 'unmapped' END AS mapping,
    count(*) AS present_records,
    count(*) FILTER (kind = 'NULL') AS null_records,
    (SELECT count(*) FROM records) - count(*) AS absent_records,
    count(DISTINCT file_path) AS files,
    min(modified_at) AS first_seen,
    max(modified_at) AS last_seen
FROM fields
GROUP BY field_name
