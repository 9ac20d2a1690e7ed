"""Structured Streaming jobs over the change extracts, with idempotent sinks."""
