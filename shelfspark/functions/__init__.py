"""Column expressions for text, dates, JSON, HTML and definitions shared across the shop tables."""
