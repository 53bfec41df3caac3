-- The export gives back exactly what went in.
FROM cart_events
