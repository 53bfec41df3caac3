-- The fetches at which a product's discounted price changed.
WITH fetches AS (
    FROM ${payload_products}
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY payload_id DESC, entry_position DESC) = 1
), changes AS (
    SELECT *, discounted_price - lag(discounted_price) OVER (PARTITION BY product_id ORDER BY fetched_at) AS change
    FROM fetches
    QUALIFY change IS DISTINCT FROM 0
)
SELECT product_id, fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) AS valid_to,
    discounted_price, change::DECIMAL(19, 6) AS price_change
FROM changes
