"""Column expressions: cleaning rules, calendar attributes and risk measures."""
