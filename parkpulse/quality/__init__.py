"""Data quality checks for the warehouse and the report, and the cleaned tables they produce."""
