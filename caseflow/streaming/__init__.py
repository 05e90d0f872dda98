"""Structured Streaming jobs: queue ingest, latest notes, settling and the worker."""
