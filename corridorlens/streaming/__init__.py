"""Structured Streaming versions of the cleaning, landing and monitoring jobs."""
