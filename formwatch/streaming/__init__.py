"""Structured Streaming versions of the ingest, signal, sentiment and run-state jobs."""
