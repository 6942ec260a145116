"""Structured Streaming versions of the normalisation jobs."""
