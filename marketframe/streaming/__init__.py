"""Structured Streaming jobs that keep tables current as files or rows arrive."""
