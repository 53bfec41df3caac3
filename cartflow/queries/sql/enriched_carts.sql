-- The raw carts as records.
SELECT * EXCLUDE (risk_score) FROM ${stream_enrich_carts}
