"""Read-only data quality checks. Each returns the stored rows that violate a rule."""
