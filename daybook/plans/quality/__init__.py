"""Data quality checks and audit reports."""
