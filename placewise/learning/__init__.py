"""Models and statistics derived from reviewed matches and name vectors."""
