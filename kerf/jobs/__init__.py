"""Idempotent batch jobs that write tables. Rerunning one after a failure creates no duplicates."""
