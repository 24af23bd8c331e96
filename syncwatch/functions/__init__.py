"""Shared utilities: column expressions, row and skew helpers, and executor-side numeric code."""
