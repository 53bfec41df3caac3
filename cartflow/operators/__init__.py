"""General-purpose DataFrame operators that give exact results and keep partitions balanced under key skew."""
