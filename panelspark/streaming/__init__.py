"""Structured Streaming jobs: panel upserts and repo rate aggregates with late-data bounds."""
