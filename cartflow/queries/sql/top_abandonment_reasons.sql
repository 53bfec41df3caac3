-- The five most frequent reasons of abandoned staged rows.
SELECT (row_number() OVER (ORDER BY count(*) DESC, abandonment_reason))::INTEGER AS reason_rank,
    abandonment_reason, count(*) AS carts
FROM cart_events
WHERE abandoned AND abandonment_reason IS NOT NULL
GROUP BY abandonment_reason
QUALIFY reason_rank <= 5
