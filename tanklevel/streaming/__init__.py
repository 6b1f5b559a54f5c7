"""Structured Streaming jobs: topic ingest, live aggregates and request serving."""
