"""Structured Streaming jobs: the standalone cleaner, replay, the exporter and
the windowed queries with exact per-row lateness."""
