-- The measures for all sixteen subsets of the four filters.
SELECT month_start, device_type, category_group, is_registered_user,
    count(*) AS total_carts,
    count(*) FILTER (abandoned) AS abandoned_carts,
    ((abandoned_carts * 100000 // total_carts) * 0.001)::DECIMAL(5, 2) AS abandonment_rate,
    sum(if(abandoned, 0, revenue)) AS total_revenue,
    sum(if(abandoned, potential_revenue, 0)) AS lost_revenue,
    count(DISTINCT user_id) AS unique_users
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM ${valid_carts})
GROUP BY CUBE (month_start, device_type, category_group, is_registered_user)
HAVING count(*) > 0
