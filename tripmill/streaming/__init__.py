"""Structured Streaming versions of the layers, with exactly-once upserts."""
