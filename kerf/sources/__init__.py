"""Readers for logs and settings, and Parquet table storage for results."""
