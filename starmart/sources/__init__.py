"""Readers: Parquet tables, CSV deliveries and relational tables."""
