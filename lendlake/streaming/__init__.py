"""Structured Streaming jobs over folders that extract files land in."""
