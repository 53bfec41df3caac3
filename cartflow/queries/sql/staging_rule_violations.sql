-- How many staged rows break each rule.
WITH counts AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (cart_id IS NULL) AS null_key,
        count(*) FILTER (cart_id IN (SELECT cart_id FROM cart_events GROUP BY 1 HAVING count(*) > 1)) AS repeated_key,
        count(*) FILTER (event_timestamp IS NULL) AS no_event_time,
        count(*) FILTER ((cart_value > 0 AND product_count > 0 AND total_products > 0) IS NOT TRUE) AS not_valid,
        count(abandonment_reason) FILTER (NOT abandoned) AS reason_on_completed,
        count(*) FILTER (product_count > total_quantity) AS count_above_quantity,
        count(abandoned) FILTER (
            abs(revenue - if(abandoned, 0, cart_value)) + abs(potential_revenue - if(abandoned, cart_value, 0)) > 0
        ) AS revenue_split
    FROM cart_events
)
SELECT rule_name, violating_rows, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE violating_rows)
