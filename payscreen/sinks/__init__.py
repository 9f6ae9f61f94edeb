"""Idempotent outputs: the ledger table and file sinks for streaming batches."""
