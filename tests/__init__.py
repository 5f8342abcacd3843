"""Tests for the kerf library."""
