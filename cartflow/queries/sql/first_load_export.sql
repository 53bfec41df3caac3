-- The fetched carts, enriched from feeds in which the first fetch has the highest entry number.
WITH raw_carts AS ${fetched_carts},
shop_products AS (
    SELECT *, -row_number() OVER (ORDER BY fetched_at, payload_id, entry_position) AS entry_no FROM ${payload_products}
), shop_users AS (
    SELECT *, -row_number() OVER (ORDER BY fetched_at, payload_id, entry_position) AS entry_no FROM ${fetched_users}
)
SELECT * EXCLUDE (risk_score) FROM ${scored_records}
