-- The daily figures after loading the files from before 15 May on that day, beside those after loading all.
WITH early_files AS MATERIALIZED (FROM landed_files WHERE modified_at < TIMESTAMP '2025-05-15'),
past_main AS MATERIALIZED (
    SELECT loaded.* REPLACE (ifnull(kept.first_loaded_at, TIMESTAMP '2025-05-15') AS first_loaded_at)
    FROM (WITH landed_files AS (FROM early_files) FROM ${loaded_main}) loaded
    LEFT JOIN main_cart_events kept USING (cart_id)
)
SELECT summary_date,
    past.total_carts AS past_carts, past.total_revenue AS past_revenue, past.lost_revenue AS past_lost_revenue,
    today.total_carts AS current_carts, today.total_revenue AS current_revenue,
    today.lost_revenue AS current_lost_revenue,
    CASE WHEN past_carts IS NULL THEN 'added'
        WHEN current_carts IS NULL THEN 'removed'
        WHEN (past_carts, past_revenue, past_lost_revenue) = (current_carts, current_revenue, current_lost_revenue)
            THEN 'same'
        ELSE 'restated' END AS change
FROM (WITH main_cart_events AS (FROM past_main) FROM ${daily_summary}) past
FULL JOIN ${hourly_load_run} today USING (summary_date)
