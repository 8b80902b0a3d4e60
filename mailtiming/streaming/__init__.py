"""Structured Streaming jobs that keep cells, reports and profiles current."""
