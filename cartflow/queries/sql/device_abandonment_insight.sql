-- The staged rows of each device, as delivered.
SELECT device_type, count(abandoned) AS known_outcomes, count(*) FILTER (abandoned) AS abandoned_carts,
    ((abandoned_carts * 10000 // count(*)) * 0.01)::DECIMAL(4, 1) || '%' AS abandonment_text
FROM cart_events
WHERE device_type IS NOT NULL
GROUP BY 1
