"""Column expressions: JSON cells, free-text money, dates, durations and numbers."""
