-- Each latest staged record against its stored row, field by field.
WITH compared AS (
    SELECT staged.cart_id, staged, main,
        list_filter(
            json_keys(to_json(staged))[2:19],
            lambda field: main.cart_id IS NOT NULL
                AND json_extract(to_json(staged), field) <> json_extract(to_json(main), field)
        ) AS changed_fields
    -- Adding 0 turns -0.0 into 0.0, which would differ as text.
    FROM (SELECT * REPLACE (user_age + 0 AS user_age) FROM ${latest_event_per_cart}) staged
    LEFT JOIN (SELECT * REPLACE (user_age + 0 AS user_age) FROM main_cart_events) main ON main.cart_id = staged.cart_id
)
SELECT cart_id,
    CASE WHEN main.cart_id IS NULL THEN 'insert' WHEN changed_fields = [] THEN 'unchanged' ELSE 'update' END AS action,
    changed_fields,
    main.event_timestamp IS NOT NULL AND (staged.event_timestamp >= main.event_timestamp) IS NOT TRUE AS is_stale,
    (ifnull(staged.revenue, 0) - ifnull(main.revenue, 0))::DECIMAL(19, 2) AS revenue_change,
    (ifnull(staged.potential_revenue, 0) - ifnull(main.potential_revenue, 0))::DECIMAL(19, 2)
        AS potential_revenue_change
FROM compared
