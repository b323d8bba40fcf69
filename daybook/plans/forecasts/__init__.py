"""Forecasting and peer segmentation queries."""
