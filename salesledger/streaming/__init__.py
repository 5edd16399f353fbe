"""Structured Streaming over the live sales topic: parsing, enrichment, alerts, metrics and audit."""
