"""Queries for the three fact tables and their upstream daily tables."""
