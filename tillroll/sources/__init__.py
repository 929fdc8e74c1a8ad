"""Data sources and sinks: exports, Parquet folders, the Spark catalog and SQL databases."""
