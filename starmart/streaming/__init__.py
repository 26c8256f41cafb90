"""Structured Streaming jobs that keep the star schema and monthly sales current."""
