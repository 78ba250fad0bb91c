"""Tests for the corpus operators. All texts, pages and PII used here are synthetic."""
