"""Structured Streaming jobs: incremental landing, cleaning and running aggregates."""
