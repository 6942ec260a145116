"""DataFrame operators: cleaning, dictionaries, joins and searches."""
