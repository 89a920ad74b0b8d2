"""Column expressions for dates, timestamps, ratios and JSON events."""
