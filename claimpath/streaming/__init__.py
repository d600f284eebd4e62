"""Structured Streaming jobs that maintain tables from the claims feed."""
