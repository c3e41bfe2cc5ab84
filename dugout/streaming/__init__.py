"""Structured Streaming jobs: continuous feed ingest and the running load audit."""
