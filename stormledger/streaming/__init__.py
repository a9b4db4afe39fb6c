"""Structured Streaming versions of the landing, yearly and heat-label jobs."""
