"""Batch jobs that keep the warehouse tables up to date. Every job is safe to rerun."""
