"""Continuous ingest of snapshot segments with Structured Streaming."""
