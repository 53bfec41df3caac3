-- Each stored category with its reporting group.
WITH reporting_groups(name, members) AS (VALUES
    ('Electronics', ['smartphones', 'laptops', 'tablets', 'mobile-accessories']),
    ('Fashion & Beauty', [
        'mens-shirts', 'mens-shoes', 'mens-watches', 'womens-bags', 'womens-dresses', 'womens-jewellery',
        'womens-shoes', 'womens-watches', 'tops', 'sunglasses', 'beauty', 'fragrances', 'skin-care'
    ]),
    ('Groceries', ['groceries']),
    ('Home & Kitchen', ['kitchen-accessories', 'home-decoration', 'furniture']),
    ('Automotive', ['vehicle', 'motorcycle']),
    ('Uncategorized', ['unknown'])
), texts AS (
    SELECT primary_category AS stored_category, count(*) AS carts FROM main_cart_events GROUP BY ALL
)
SELECT stored_category, if(name = 'Uncategorized', name, stored_category) AS primary_category,
    ifnull(name, 'Other') AS category_group, carts
FROM texts LEFT JOIN reporting_groups ON list_contains(members, ifnull(lower(stored_category), 'unknown'))
