"""Structured Streaming versions of the ingest and the feature refresh."""

__all__ = []
