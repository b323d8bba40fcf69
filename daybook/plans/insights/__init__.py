"""Nutrition, wellbeing and population analytics."""
