"""Data quality checks for issues in the stored tables that would silently distort the marts."""
