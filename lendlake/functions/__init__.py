"""Column expressions: cleaning, parsing, lookups and report formatting."""
