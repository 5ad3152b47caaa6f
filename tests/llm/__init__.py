"""Tests for the corpus operators. All texts, addresses, credentials and insults are synthetic test data."""
