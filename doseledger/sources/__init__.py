"""Readers and writers for the paginated API, delimited text, Parquet, stored tables and charts."""
