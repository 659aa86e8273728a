"""Structured Streaming jobs that ingest crash extracts as files arrive."""
