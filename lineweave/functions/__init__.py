"""Column expressions: regex parsing, exact arithmetic and interval blocks."""
