"""Batch jobs that read inputs, write and validate outputs, and report metrics."""
