"""Per-asset price time series: alignment, averages, and return and risk metrics."""
