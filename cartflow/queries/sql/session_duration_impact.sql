-- Valid carts per band of session length.
WITH bands(label, up_to) AS (VALUES ('0-5 mins', 5), ('6-15 mins', 15), ('16-30 mins', 30)),
banded AS (
    SELECT *, (SELECT arg_min(label, up_to) FROM bands WHERE session_duration_minutes <= up_to) AS band
    FROM ${valid_carts}
)
SELECT ifnull(band, '30+ mins') AS session_duration_range,
    count(*) AS total_carts,
    count(*) FILTER (NOT abandoned) AS completed_carts,
    ((completed_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS conversion_rate,
    avg(cart_value) AS avg_cart_value,
    sum(revenue) AS total_revenue,
    avg(total_products) AS avg_products
FROM banded
GROUP BY 1
