"""Structured Streaming jobs: ingestion and the closing of days into rollups and snapshots."""
