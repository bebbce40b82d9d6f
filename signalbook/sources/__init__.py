"""Readers for the raw tables and archived replies, and the sinks jobs write to."""
