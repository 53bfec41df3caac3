-- Segments of valid abandoned carts. The score is worked out in whole cents and thousandths.
WITH segments AS (
    SELECT abandonment_category, device_type, cart_size_category,
        count(*) AS n, sum(potential_revenue) AS amount, (amount * 100)::HUGEINT AS cents
    FROM ${valid_carts}
    WHERE abandoned
    GROUP BY 1, 2, 3
)
SELECT abandonment_category, device_type, cart_size_category,
    n AS abandoned_carts,
    amount AS total_recoverable_revenue,
    amount::DOUBLE / n AS avg_cart_value,
    (((300000 * n * n + 5 * cents * n + 20 * cents) // (1000 * n)) * 0.001)::DECIMAL(18, 2) AS priority_score,
    (amount * 0.25)::DECIMAL(38, 4) AS estimated_25pct_recovery,
    ifnull(follow_up, 'Generic follow-up email') AS recommended_action
FROM segments LEFT JOIN ${follow_ups} USING (abandonment_category)
