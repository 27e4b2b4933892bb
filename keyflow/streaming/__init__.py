"""Structured Streaming forms of the jobs: keyed state, window joins, ingestion."""
