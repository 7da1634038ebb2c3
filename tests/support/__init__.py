"""Synthetic test data, naive reference implementations, and comparison helpers."""
