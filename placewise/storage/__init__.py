"""Persistent tables and temporary scratch storage for jobs."""
