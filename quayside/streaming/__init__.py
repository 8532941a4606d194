"""Structured Streaming forms of the event-driven jobs; each has a batch twin in ``plans``."""
