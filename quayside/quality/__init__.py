"""Data quality reports for delivered files, delivered rows and published tables."""
