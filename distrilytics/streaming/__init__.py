"""Continuous versions of the reports over the sale feed (Structured Streaming)."""
