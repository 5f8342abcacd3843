"""Data quality checks that detect issues in the log and measure their impact on reports."""
