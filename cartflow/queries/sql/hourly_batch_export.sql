-- The records of all batches.
FROM ${enriched_carts}
