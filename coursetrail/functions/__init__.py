"""Column expressions for timestamps, strings, log evidence and provider responses."""
