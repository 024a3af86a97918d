"""Column expressions: JSON line validation and typing, message envelopes, time helpers."""
