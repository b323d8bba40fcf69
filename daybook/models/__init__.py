"""Spark models trained on data before a split date and evaluated on the remaining holdout period."""
