-- Each reason of an abandoned cart with the category of the first rule whose keywords it holds.
WITH rules(priority, keywords, category) AS (VALUES
    (1, 'price|cost', 'Price/Cost Related'),
    (2, 'checkout|complicated', 'Checkout Issues'),
    (3, 'browsing', 'Just Browsing'),
    (4, 'compare', 'Comparison Shopping'),
    (5, 'security|payment', 'Security/Payment Concerns'),
    (6, 'account', 'Account Issues')
), texts AS (
    SELECT abandonment_reason, count(*) AS abandoned_carts, ifnull(sum(potential_revenue), 0) AS lost_revenue
    FROM main_cart_events
    WHERE abandoned
    GROUP BY ALL
)
SELECT abandonment_reason, ifnull(arg_min(category, priority), 'Other') AS abandonment_category,
    abandoned_carts, lost_revenue
FROM texts LEFT JOIN rules ON regexp_matches(lower(abandonment_reason), keywords)
GROUP BY ALL
