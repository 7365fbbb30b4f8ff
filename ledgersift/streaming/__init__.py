"""Structured Streaming jobs over landing CSV files and the transaction change feed."""
