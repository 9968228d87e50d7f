"""Structured Streaming jobs that keep stores and reports up to date."""
