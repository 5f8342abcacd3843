"""Transformations that turn raw events into the sections of the daily report."""
