"""Readers and writers: Parquet tables, landed JSON pages, the request API, JSON records."""
