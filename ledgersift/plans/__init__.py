"""Batch jobs that keep stored layers and tables up to date. All jobs are safe to rerun."""
