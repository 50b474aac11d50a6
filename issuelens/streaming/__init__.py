"""Structured Streaming jobs: continuous ingest of landed responses."""
