"""Aggregations and exports of wearable samples."""
