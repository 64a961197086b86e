"""Structured Streaming versions of the listing ingest and the seen history."""
