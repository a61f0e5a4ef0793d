"""Column expressions: account codes, report numbers, ratios, names and file paths."""
