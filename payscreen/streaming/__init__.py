"""Structured Streaming readers and exactly-once outputs."""
