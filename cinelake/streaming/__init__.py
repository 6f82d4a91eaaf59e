"""Incremental jobs run as Structured Streaming file streams."""
