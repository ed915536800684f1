"""Structured Streaming jobs: the live view with its clock, and the hourly landing."""
