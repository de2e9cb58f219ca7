"""Data sources and sinks: files, tables, scratch storage and synthetic data."""
