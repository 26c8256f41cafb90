"""Column expressions: text parsing, deterministic keys, calendar parts and exact rounding."""
