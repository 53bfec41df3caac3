-- The headline figures of the first load as text.
SELECT count(*) AS total_carts,
    ((count(*) FILTER (abandoned) * 10000 // nullif(count(*), 0)) * 0.01)::DECIMAL(4, 1) || '%' AS abandonment_text,
    '$' || format('{:,.2f}', ifnull(sum(revenue), 0)) AS revenue_text,
    '$' || format('{:,.2f}', ifnull(sum(potential_revenue), 0)) AS lost_revenue_text
FROM ${first_load_export}
