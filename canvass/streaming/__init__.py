"""Structured Streaming jobs: continuous ingest, live intent counts, hourly counts."""
