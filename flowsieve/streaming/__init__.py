"""Structured Streaming jobs over a stream of flow messages."""
