"""Structured Streaming versions of the ingest, log and scoring jobs."""
