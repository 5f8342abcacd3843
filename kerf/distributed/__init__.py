"""Utilities that limit task size when the log is skewed toward one machine, site or event."""
