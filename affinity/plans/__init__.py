"""Spark execution helpers: staged tables, skew-resistant joins and concurrent actions."""
