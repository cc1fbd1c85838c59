"""Restartable Structured Streaming versions of the scoring and monitoring jobs."""
