"""Readers and writers for CSV exports, the window history, the card store and the vector index."""
