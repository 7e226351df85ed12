"""Structured Streaming versions of the staging and panel jobs."""
