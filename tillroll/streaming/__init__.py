"""Structured Streaming jobs over landing folders and the idempotent merges they share."""
