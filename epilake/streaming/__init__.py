"""Structured Streaming versions of the cleaning, totals and latest-revision jobs."""
