"""Data sources: Parquet and CSV feeds, the book database and the reporting service."""
