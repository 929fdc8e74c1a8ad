"""Data quality checks for missing, inconsistent, unmatched and duplicate data in stored tables."""
