"""Structured Streaming jobs that keep current lines and token sums up to date."""
