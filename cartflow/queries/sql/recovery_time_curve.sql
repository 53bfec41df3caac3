-- Abandoned carts that were followed by a purchase, for each waiting time that is over.
WITH waits AS (
    SELECT unnest([1, 3, 6, 12, 24, 48, 72, 168]) AS waiting_hours
), latest AS (
    SELECT max(cart_time) FROM ${valid_carts} WHERE user_id IS NOT NULL
)
SELECT waiting_hours, count(cart_id) AS abandoned_carts,
    count(*) FILTER (recovered_at <= abandoned_at + to_hours(waiting_hours)) AS recovered_carts,
    ((20000 * recovered_carts + abandoned_carts) // nullif(2 * abandoned_carts, 0) * 0.01)::DECIMAL(5, 2)
        AS recovery_rate
FROM (SELECT waiting_hours, (FROM latest) - to_hours(waiting_hours) AS last_start FROM waits)
LEFT JOIN ${abandoned_cart_recovery} ON abandoned_at <= last_start
GROUP BY waiting_hours
