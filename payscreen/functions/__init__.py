"""Column-level building blocks: JSON decoding, time parsing and the screening rules."""
