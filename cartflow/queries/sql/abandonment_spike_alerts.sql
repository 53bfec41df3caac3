-- Each day and device against the 28 days before.
WITH days AS (
    SELECT transaction_date, device_type, count(*) AS total_carts, count(*) FILTER (abandoned) AS abandoned_carts
    FROM ${valid_carts}
    GROUP BY ALL
), compared AS (
    SELECT today.*,
        ifnull(sum(earlier.total_carts), 0)::BIGINT AS baseline_carts,
        sum(earlier.abandoned_carts) / sum(earlier.total_carts) AS baseline_rate
    FROM days today
    LEFT JOIN days earlier ON earlier.device_type = today.device_type
        AND today.transaction_date - earlier.transaction_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *,
    total_carts * baseline_rate + 3 * sqrt(total_carts * baseline_rate * (1 - baseline_rate)) AS upper_limit,
    total_carts >= 20 AND baseline_carts >= 100 AND abandoned_carts > upper_limit + 0.000001 AS is_spike
FROM compared
