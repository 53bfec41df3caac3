"""Models fitted to cart data: risk, segments, forecasts, recommendations and themes."""
