-- The accepted records with their load time.
SELECT * EXCLUDE (file_path, record_position), TIMESTAMP '2025-07-01' AS staging_load_date FROM ${stream_file_ingest}
