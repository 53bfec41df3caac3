-- The files named like batches, with their records, or null unless they are an array of objects.
WITH parsed AS (
    SELECT file_path, modified_at, if(json_valid(body), body, 'null')::JSON AS document
    FROM landed_files
    WHERE regexp_matches(file_path, '(^|/)enriched_carts_[^/]*\.json$')
)
SELECT file_path, modified_at,
    CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
        THEN json_extract(document, '$[*]') END AS records
FROM parsed
