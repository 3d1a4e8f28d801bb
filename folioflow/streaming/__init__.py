"""Structured Streaming versions of the write operators."""
