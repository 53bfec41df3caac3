-- Control totals of the four analytics tables.
SELECT 'cleaned_carts' AS table_name, count(*) AS row_count, count(*) AS carts,
    ifnull(sum(potential_revenue) FILTER (abandoned), 0) AS lost_revenue
FROM ${cleaned_carts}
UNION ALL
SELECT 'daily_summary', count(*), ifnull(sum(total_carts), 0)::BIGINT, ifnull(sum(lost_revenue), 0)
FROM ${daily_summary}
UNION ALL
SELECT 'category_performance', count(*), ifnull(sum(total_carts), 0)::BIGINT, ifnull(sum(lost_revenue), 0)
FROM ${category_performance}
UNION ALL
SELECT 'abandonment_analysis', count(*), ifnull(sum(total_abandoned_carts), 0)::BIGINT,
    ifnull(sum(total_lost_revenue), 0)
FROM ${abandonment_analysis}
