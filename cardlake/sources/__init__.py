"""Declared schemas, typed loading of the extracts and request logs, and ingest."""
