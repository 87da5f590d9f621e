"""Column expressions: codes, derived features, dates, report values, run names."""
