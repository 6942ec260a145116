"""Pluggable encoders that embed names as vectors."""
