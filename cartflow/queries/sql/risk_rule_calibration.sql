-- The risk rule against the known outcomes.
SELECT high_value, many_units, on_mobile, risk_score,
    count(*) AS carts,
    count(*) FILTER (abandoned) AS abandoned_carts,
    avg(abandoned::INTEGER) AS observed_rate,
    avg(pow(risk_score - abandoned::INTEGER, 2)) AS brier_score,
    sum(risk_score * cart_value::DECIMAL(24, 2)) AS expected_lost_revenue,
    sum(if(abandoned, cart_value, 0)) AS actual_lost_revenue
FROM ${valued_carts}
WHERE abandoned IS NOT NULL
GROUP BY ALL
