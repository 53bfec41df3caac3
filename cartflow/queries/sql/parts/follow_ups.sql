-- The abandonment categories that have a follow-up of their own.
FROM (VALUES
    ('Price/Cost Related', 'Offer discount coupons or free shipping'),
    ('Checkout Issues', 'Simplify checkout process'),
    ('Security/Payment Concerns', 'Add trust badges and security info'),
    ('Just Browsing', 'Send reminder emails with cart')
) follow_ups(abandonment_category, follow_up)
