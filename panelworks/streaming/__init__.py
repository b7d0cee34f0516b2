"""Structured Streaming jobs that incrementally update tables as responses, records and runs arrive."""
