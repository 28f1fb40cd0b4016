"""Structured Streaming jobs over the order line and order event feeds."""
