"""Scalar helpers for SQL expression strings, column names and probability distributions."""
