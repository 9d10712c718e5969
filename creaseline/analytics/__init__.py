"""Analytical queries over the star schema. Each function takes its input tables, which need not be materialized."""
