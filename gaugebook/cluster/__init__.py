"""Utilities for running jobs on a large cluster: shared scratch space, size checks and skew handling."""
