"""Data quality checks across multiple raw tables."""
