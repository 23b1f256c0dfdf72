"""Structured Streaming jobs over the ledger, order-line and web-order exports."""
