-- Each load day's totals. An hour is one file as long as it has at most a million rows.
SELECT staging_load_date::DATE AS load_day, count(DISTINCT hour(staging_load_date))::INTEGER AS load_hours,
    count(*) AS stored_rows, count(DISTINCT cart_id) AS carts,
    ifnull(sum(revenue), 0) AS revenue, ifnull(sum(potential_revenue), 0) AS potential_revenue,
    load_hours::BIGINT AS files_before, (stored_rows + 999999) // 1000000 AS files_after
FROM cart_events
GROUP BY load_day
