"""Structured Streaming ingest of landed JSON pages."""
