-- The staged revenue of each size band, as delivered.
SELECT cart_size_category, ifnull(sum(revenue), 0) AS revenue
FROM cart_events
WHERE cart_size_category IS NOT NULL
GROUP BY 1
