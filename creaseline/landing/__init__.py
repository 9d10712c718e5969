"""Landing zone for many small CSV files, stored as one row per file, each with its own header."""
