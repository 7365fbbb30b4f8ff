"""Readers and writers: CSV, Parquet, the Spark catalog and relational databases."""
