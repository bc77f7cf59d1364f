"""Structured Streaming loads, window scores and film upserts."""
