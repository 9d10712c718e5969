"""Ball-by-ball cricket analytics on Spark: load raw exports into a star schema and query it."""

__version__ = "0.1.0"
