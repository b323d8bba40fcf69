"""End-to-end pipeline runs and reports on their warehouse output."""
