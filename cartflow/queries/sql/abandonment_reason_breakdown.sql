-- Abandoned carts with a known kind of reason, valid or not.
WITH taken AS (FROM ${cleaned_carts} WHERE abandonment_category NOT IN ('Completed Cart', 'Other'))
SELECT abandonment_category,
    count(*) AS abandoned_carts,
    ((abandoned_carts * 100000 // (SELECT count(*) FROM taken)) * 0.001)::DECIMAL(5, 2) AS percentage,
    sum(potential_revenue) AS lost_revenue,
    avg(potential_revenue) AS avg_lost_value,
    avg(session_duration_minutes) AS avg_session_duration,
    avg(total_products) AS avg_products
FROM taken
GROUP BY 1
