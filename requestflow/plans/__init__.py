"""Models over the loaded table and the end-to-end jobs."""
