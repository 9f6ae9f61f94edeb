"""Readers of landed topic tables, stored ledgers and live streams."""
