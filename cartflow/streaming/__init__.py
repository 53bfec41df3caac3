"""Structured Streaming jobs that incrementally update warehouse tables.

Records can arrive weeks late or be redelivered at any time, and none may be dropped. No watermark
could safely expire their state, so these jobs keep it in warehouse tables rather than in Spark's
state store. Each micro-batch is pre-aggregated to mitigate skew from hot keys, then writes only
the state partitions it changes. Per-cart state requires scanning the cart ID column across all
partitions; all other reads use partition pruning.
"""
