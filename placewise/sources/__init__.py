"""Readers for listings, municipality lists, directory pages and dictionary files."""
