"""Continuous monitoring of arriving ledger rows with Structured Streaming."""
