"""Column expressions: text cleaning, months, parsing, classification and metrics."""
