"""Structured Streaming jobs that keep persistent tables up to date across restarts."""
