"""Data quality checks that gate a build, and audits of its assumptions about the source data."""
