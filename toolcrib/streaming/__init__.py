"""Structured Streaming jobs over the ledger and the lending requests."""
