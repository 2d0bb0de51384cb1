"""Typed readers and writers: the ledger, landing lines, CSV exports, synthetic ledgers."""
