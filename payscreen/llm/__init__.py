"""Preparation of training text: filters, joins, extraction, mixing, sharding."""
