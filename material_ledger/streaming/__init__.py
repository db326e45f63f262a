"""Structured Streaming jobs that incrementally update stored tables as facts and edits arrive."""
