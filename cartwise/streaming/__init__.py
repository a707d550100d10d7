"""Structured Streaming jobs: arriving feed files and live cart events."""
