"""Structured Streaming jobs that incrementally update persistent tables and resume after a restart."""
