"""Structured Streaming jobs: continuous ingestion and aggregation."""
