-- Each cart's first abandonment, where it is due and no purchase followed within a day.
WITH firsts AS (
    SELECT cart_id, event_timestamp AS abandoned_at, event_timestamp + INTERVAL 24 HOUR AS due_at,
        ifnull(potential_revenue, 0)::DECIMAL(18, 2) AS value_at_stake
    FROM cart_events
    WHERE abandoned AND cart_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY abandoned_at, value_at_stake DESC) = 1
)
FROM firsts
WHERE due_at <= TIMESTAMP '2025-07-01' AND NOT EXISTS (
    FROM cart_events later
    WHERE later.cart_id = firsts.cart_id AND later.abandoned IS NOT TRUE
        AND later.event_timestamp BETWEEN abandoned_at AND due_at
)
