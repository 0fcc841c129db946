"""Data quality checks, failure reports and quarantine of invalid rows."""
