"""Structured Streaming jobs that keep quality outputs current as rows arrive."""
