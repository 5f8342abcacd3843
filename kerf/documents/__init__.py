"""PDF output for the daily report. Spark renders and groups the pages; tasks only stream them to disk."""
