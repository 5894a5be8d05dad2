"""Batch jobs that read stored data, apply operators and write tables."""
