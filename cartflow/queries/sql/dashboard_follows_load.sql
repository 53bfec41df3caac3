-- The reports of the stored carts until the run has finished, and then those of the merged ones.
WITH merged AS MATERIALIZED ${loaded_main}
SELECT unnest(['before', 'stopped']) AS moment, * FROM ${report_totals}
UNION ALL
SELECT 'after', * FROM (WITH main_cart_events AS (FROM merged) FROM ${report_totals})
