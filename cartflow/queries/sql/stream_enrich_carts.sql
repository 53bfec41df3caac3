-- The enriched raw carts, timed in whole seconds.
SELECT * REPLACE (date_trunc('second', event_timestamp) AS event_timestamp) FROM ${scored_records}
