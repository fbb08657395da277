"""Metrics, explanations and data-quality reports."""
