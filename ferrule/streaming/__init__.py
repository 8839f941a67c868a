"""Structured Streaming jobs: step ingestion, running episode totals, request scoring and online Q-tables."""
