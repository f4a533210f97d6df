"""Incremental, restartable versions of the ingestion jobs (Structured Streaming)."""
