"""Restartable Structured Streaming versions of the table-building jobs."""
