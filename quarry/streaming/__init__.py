"""Structured Streaming jobs over topic messages."""

__all__ = [
]
