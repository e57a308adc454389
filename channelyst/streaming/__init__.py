"""Structured Streaming jobs over arriving order exports."""
