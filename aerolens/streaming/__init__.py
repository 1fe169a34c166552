"""Structured Streaming ingest and live refresh of the marts."""
