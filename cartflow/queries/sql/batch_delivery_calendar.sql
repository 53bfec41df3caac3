-- Batch files per day of the time in their names, days without any included.
WITH stamped AS (
    SELECT modified_at, try_strptime(split_part(file_path, '/', -1)[16:30], '%Y%m%d_%H%M%S') AS batch_time
    FROM landed_files
    WHERE regexp_matches(file_path, '(^|/)enriched_carts_\d{8}_\d{6}[^/]*\.json$')
        AND batch_time < TIMESTAMP '2025-07-01' AND modified_at <= TIMESTAMP '2025-07-01'
), days AS (
    SELECT unnest(generate_series(min(batch_time)::DATE, DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS batch_date,
        min(batch_time) AS first_batch
    FROM stamped
)
SELECT batch_date, count(batch_time) AS files,
    24 - if(batch_date = first_batch::DATE, hour(first_batch), 0) AS due_hours,
    due_hours - count(DISTINCT hour(batch_time)) AS missed_hours,
    count(*) FILTER (modified_at > batch_time + INTERVAL 2 HOUR) AS late_files
FROM days LEFT JOIN stamped ON batch_time::DATE = batch_date
GROUP BY batch_date, first_batch
