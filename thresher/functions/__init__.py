"""Column expressions: random draws, null-safe statistics, histogram features."""
