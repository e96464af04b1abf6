"""Structured Streaming jobs that recover from a restart without losing or duplicating rows."""
