"""Structured Streaming jobs that keep Silver and the yearly summary current."""
