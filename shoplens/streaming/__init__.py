"""Structured Streaming jobs: exactly-once keyed aggregates and continuous order application."""
