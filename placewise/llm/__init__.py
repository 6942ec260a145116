"""Prepare text for training language models: filter, deduplicate, redact, tokenize and pack it.

Nothing else in the library imports this package. `placewise.llm.jobs` applies each operator to the
tables in a data directory.
"""
