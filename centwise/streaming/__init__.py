"""Structured Streaming jobs, sources and sinks."""
