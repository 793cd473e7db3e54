"""Structured Streaming jobs over the transaction stream and the raw area."""
