"""Column expressions and per-value helpers: exact rounding, clocks and event times, the image codec."""
