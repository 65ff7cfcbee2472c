"""Column expressions: lenient timestamps, money arithmetic and quality rules."""
