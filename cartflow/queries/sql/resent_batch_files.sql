-- Batch files with the same name and content, and the verdict on them.
WITH resent AS (
    SELECT split_part(file_path, '/', -1) AS file_name, sha256(body) AS digest, count(*) AS copies,
        first(file_path ORDER BY modified_at, file_path) AS first_path,
        min(modified_at) AS first_landed_at, max(modified_at) AS last_landed_at
    FROM landed_files
    WHERE file_name GLOB 'enriched_carts_*.json'
    GROUP BY file_name, digest
    HAVING copies > 1
)
SELECT resent.*, verdict, if(verdict = 'accepted', records * (copies - 1), 0) AS repeated_records
FROM resent JOIN ${batch_file_check} ON file_path = first_path
