"""Structured Streaming jobs over delivered invoice lines."""
