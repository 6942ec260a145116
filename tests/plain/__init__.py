"""Simple, unoptimized Python reference implementations used to verify the Spark jobs."""
