"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that write their output use a new scratch folder and return the result read back from it.
To persist tables, call the jobs in `kerf.jobs` with your own output folders.
"""
