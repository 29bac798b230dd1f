"""Data quality checks on feed contents, the effects of cleaning, and missing data."""
