"""Column expressions: text keys, JSON fields, numbers, dates and string similarity."""
