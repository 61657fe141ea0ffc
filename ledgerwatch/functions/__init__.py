"""Column expressions: exact ratios, feature rules and prompt text."""
