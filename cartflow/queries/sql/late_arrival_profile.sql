-- Staged rows per load day by their delay, and those for which a later event had come before.
WITH arrivals AS (
    SELECT staging_load_date, epoch_us(staging_load_date) - epoch_us(event_timestamp) AS micros,
        micros / 60000000 AS delay,
        EXISTS (
            FROM cart_events other
            WHERE other.cart_id = this.cart_id
                AND other.staging_load_date < this.staging_load_date
                AND other.event_timestamp > this.event_timestamp
        ) AS is_outdated
    FROM cart_events this
)
SELECT staging_load_date::DATE AS load_day, count(*) AS staged_rows,
    count(*) FILTER (delay IS NULL) AS untimed_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay BETWEEN 0 AND 120) AS on_time_rows,
    count(*) FILTER (delay > 120 AND delay <= 1440) AS late_rows,
    count(*) FILTER (delay > 1440) AS very_late_rows,
    count(*) FILTER (is_outdated) AS outdated_rows,
    max(micros // 60000000 - (micros % 60000000 < 0)::INT) AS max_delay_minutes
FROM arrivals
GROUP BY 1
