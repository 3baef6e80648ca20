"""Structured Streaming jobs: file and topic sources, per-batch and stateful aggregations, idempotent sinks."""
