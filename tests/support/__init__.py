"""Test tables, comparison helpers and row-by-row reference implementations of the models."""
