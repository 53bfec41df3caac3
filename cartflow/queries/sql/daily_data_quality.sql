-- Per day, the invalid carts and the quality points lost.
SELECT transaction_date, count(*) AS carts,
    count(*) FILTER (NOT has_valid_data) AS invalid_carts,
    count(*) FILTER (data_quality_score = 100) AS perfect_carts,
    count(*) FILTER (NOT is_registered_user) AS no_name,
    count(*) FILTER (main.user_age IS NULL) AS no_age,
    count(*) FILTER ((main.cart_value > 0) IS NOT TRUE) AS no_value,
    count(*) FILTER ((main.product_count > 0) IS NOT TRUE) AS no_products,
    count(*) FILTER (category_group = 'Uncategorized') AS no_category,
    ((sum(data_quality_score) * 1000 // carts) * 0.001)::DECIMAL(5, 2) AS avg_quality_score,
    sum(if(has_valid_data, 0, cleaned.revenue)) AS excluded_revenue
FROM ${cleaned_carts} cleaned JOIN main_cart_events main USING (cart_id)
GROUP BY transaction_date
