"""Tests for Daybook."""
