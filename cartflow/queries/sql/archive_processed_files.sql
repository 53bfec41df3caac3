-- Accepted files end up in the archive, by the first run after they landed.
SELECT file_path,
    if(verdict = 'accepted', 'archive', 'landing') AS location,
    CASE WHEN verdict <> 'accepted' THEN NULL
        WHEN modified_at < TIMESTAMP '2025-05-15' THEN TIMESTAMP '2025-05-15'
        ELSE TIMESTAMP '2025-07-01' END AS loaded_at,
    if(verdict = 'accepted', records, 0) AS loaded_records
FROM ${batch_file_check} JOIN landed_files USING (file_path)
