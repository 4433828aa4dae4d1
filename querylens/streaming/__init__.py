"""Structured Streaming versions of the incremental models."""
