"""Tests for the corpus operators. All texts, insults, personal data and keys in them are synthetic."""
