"""Structured Streaming jobs that can restart without losing or duplicating messages."""
