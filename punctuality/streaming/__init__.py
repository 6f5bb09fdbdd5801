"""Structured Streaming jobs: running reports, file ingest and correction merges."""
