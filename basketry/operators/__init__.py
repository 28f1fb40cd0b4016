"""Reusable DataFrame operators: keyed deduplication, dense indexing,
connected components, similarity joins and frequent pairs."""
