"""Batch jobs that take paths, update persistent tables, and are safe to rerun after an interruption."""
