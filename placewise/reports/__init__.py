"""Audit and summary reports for dictionaries, matches and market data."""
