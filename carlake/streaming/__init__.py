"""Structured Streaming versions of the loads and reports."""
