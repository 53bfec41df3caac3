-- The verdict on every landed file.
WITH faulty AS (SELECT file_path, count(DISTINCT record_position) AS n FROM ${quarantine_bad_records} GROUP BY ALL)
SELECT file_path,
    CASE WHEN batch.modified_at IS NULL THEN 'ignored'
        WHEN batch.records IS NULL THEN 'malformed'
        WHEN n > 0 THEN 'bad_values'
        ELSE 'accepted' END AS verdict,
    len(batch.records) AS records,
    if(batch.records IS NULL, NULL, ifnull(n, 0)) AS bad_records
FROM landed_files LEFT JOIN ${batch_files} batch USING (file_path) LEFT JOIN faulty USING (file_path)
