-- Distinct valid events per hour and device.
SELECT date_trunc('hour', event_timestamp) AS hour_start, ifnull(device_type, 'Unknown') AS device_type,
    count(*) AS events,
    count(*) FILTER (abandoned) AS abandoned_events,
    ifnull(sum(revenue) FILTER (abandoned IS NOT TRUE), 0) AS revenue,
    ifnull(sum(potential_revenue) FILTER (abandoned), 0) AS lost_revenue
FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM ${stream_dedup_events})
WHERE event_timestamp IS NOT NULL AND cart_value > 0 AND product_count > 0 AND total_products > 0
GROUP BY 1, 2
