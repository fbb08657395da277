"""Structured Streaming jobs that publish, validate, score, store and monitor transactions."""
