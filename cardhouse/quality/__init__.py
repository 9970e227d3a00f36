"""Data quality checks and repairs for history tables, fact tables and the source system."""
