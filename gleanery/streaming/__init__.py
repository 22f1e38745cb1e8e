"""Incremental versions of the batch loads, built on Structured Streaming."""
