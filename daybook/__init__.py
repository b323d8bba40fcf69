"""Daybook: food, sleep, training and mood analytics over many people's Markdown journals, on Spark."""

__version__ = "0.1.0"
