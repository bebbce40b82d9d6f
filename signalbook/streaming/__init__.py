"""Structured Streaming jobs over live polls and incoming samples."""
