-- The size of each layer.
SELECT (SELECT count(*) FROM cart_events) AS staging_rows,
    (SELECT count(*) FROM main_cart_events) AS main_rows,
    count(*) AS cleaned_rows,
    count(DISTINCT transaction_date) FILTER (has_valid_data) AS daily_rows,
    count(DISTINCT (category_group, primary_category)) FILTER (has_valid_data) AS category_rows,
    count(DISTINCT abandonment_category) FILTER (has_valid_data AND abandoned) AS abandonment_rows
FROM ${cleaned_carts}
