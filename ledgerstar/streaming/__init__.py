"""Structured Streaming jobs over arriving extract files and return notices."""
