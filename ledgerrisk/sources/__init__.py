"""Scans and sinks: the transactions topic, the stored layers and the input tables."""
