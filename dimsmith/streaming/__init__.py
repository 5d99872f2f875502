"""Streaming jobs: staging, hourly sales, line de-duplication, customer counts."""

__all__ = [
]
