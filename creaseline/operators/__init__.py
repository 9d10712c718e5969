"""Relational and graph operators that are robust to data skew."""
