-- Removes each word in a window of fifty that a document with a smaller id also has. Ids must be unique.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT doc_id, unnest(digests) AS digest, generate_subscripts(digests, 1) AS place
    FROM (
        SELECT doc_id, [md5_number(array_to_string(words[n:n + 49], ' ')) FOR n IN range(1, len(words) - 48)] AS digests
        FROM split
    )
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY digest))
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
