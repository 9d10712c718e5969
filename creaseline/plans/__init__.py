"""Batch jobs to explore, validate, and build silver, gold and chart data, individually or end to end."""
