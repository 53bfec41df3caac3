-- Lost and recovered revenue, with each purchase credited to the last cart abandoned before it.
WITH linked AS (
    SELECT link.*, abandonment_category, if(is_open, 0, lost_revenue) AS decided_loss,
        recovery_cart_id IS NOT NULL AND NOT is_open
        AND row_number() OVER (PARTITION BY recovery_cart_id ORDER BY abandoned_at DESC, cart_id DESC) = 1 AS credited
    FROM ${recoveries} link JOIN ${cleaned_carts} USING (cart_id)
)
SELECT abandonment_category, count(*) FILTER (NOT is_open) AS abandoned_carts, count(*) FILTER (is_open) AS open_carts,
    count(*) FILTER (credited) AS recovered_carts,
    sum(decided_loss) AS lost_revenue,
    sum(if(credited, greatest(least(linked.lost_revenue, recovery_revenue), 0), 0)) AS recovered_revenue,
    try_cast(
        ((recovered_revenue * 10000000)::HUGEINT // nullif(sum(decided_loss) * 100, 0)::HUGEINT) * 0.001
        AS DECIMAL(5, 2)
    ) AS observed_percentage,
    25::DECIMAL(5, 2) AS assumed_percentage
FROM linked
GROUP BY 1
