"""Structured Streaming jobs: live window queries, running rankings, streaming ingest."""
