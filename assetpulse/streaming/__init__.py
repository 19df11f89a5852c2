"""Structured Streaming jobs: bronze, silver and refreshed gold from streamed feeds."""
