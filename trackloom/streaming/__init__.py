"""Structured Streaming jobs that keep the catalog current as files arrive."""
