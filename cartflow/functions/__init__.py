"""Column expressions: business rules, measures, decimal arithmetic, timezone-naive timestamps and strict JSON."""
