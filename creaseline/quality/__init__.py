"""Data quality checks: profiling, row-level validation and audits."""
