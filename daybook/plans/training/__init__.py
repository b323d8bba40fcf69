"""Strength, plan adherence and training load analytics."""
