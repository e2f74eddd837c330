"""Readers, writers and declared schemas of the review tables."""
