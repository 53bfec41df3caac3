-- Each merge with the merge before it and the first refresh before the next one.
WITH merges AS (
    SELECT *, lead(run_id) OVER w AS next_id, lag(main_rows_after) OVER w AS previous_rows,
        lag(run_time) OVER w AS previous_time
    FROM run_log
    WHERE status = 'UPSERT_COMPLETED'
    WINDOW w AS (ORDER BY run_id)
)
SELECT m.run_id, r.run_id AS refresh_run_id,
    m.main_rows_after - m.main_rows_before AS inserted_rows,
    m.inserted_or_updated_rows - inserted_rows AS updated_rows,
    m.staging_rows - m.inserted_or_updated_rows AS dropped_rows,
    previous_rows - m.main_rows_before AS vanished_rows,
    epoch(date_trunc('minute', TIMESTAMP 'epoch' + (m.run_time - previous_time)))::BIGINT // 60
        AS minutes_since_previous,
    CASE WHEN r.run_id IS NULL THEN 'no_refresh'
        WHEN r.cleaned_rows = m.main_rows_after THEN 'ok'
        ELSE 'count_mismatch' END AS finding
FROM merges m
LEFT JOIN (FROM run_log WHERE status = 'REFRESH_COMPLETED') r
    ON r.run_id > m.run_id AND (r.run_id < next_id) IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY m.run_id ORDER BY r.run_id) = 1
