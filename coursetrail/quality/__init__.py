"""Data quality checks for source table issues that would distort an audit."""
