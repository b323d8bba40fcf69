"""Queries that build raw, versioned and staged tables from journals and the food diary."""
