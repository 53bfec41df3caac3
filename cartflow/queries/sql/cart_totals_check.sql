-- Raw carts whose declared totals differ from their lines.
SELECT cart_id, batch_time,
    total_products, ifnull(len(products), 0)::INTEGER AS line_count,
    total_quantity, ifnull(list_sum([line.quantity FOR line IN products]), 0)::BIGINT AS line_quantity,
    CASE WHEN total_products = line_count THEN 'quantity'
        WHEN total_quantity = line_quantity THEN 'products'
        ELSE 'both' END AS mismatch
FROM raw_carts
WHERE (total_products = line_count AND total_quantity = line_quantity) IS NOT TRUE
