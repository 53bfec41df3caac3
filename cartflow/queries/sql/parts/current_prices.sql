-- Unit price and category by each product's last entry.
SELECT product_id, ifnull(category, 'Unknown') AS category,
    ifnull(price, 0)::DECIMAL(20, 2) * (100 - ifnull(discount_percentage, 0)) * 0.01 AS unit_price
FROM shop_products
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY product_id)
