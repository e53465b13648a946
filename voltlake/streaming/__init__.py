"""Structured Streaming jobs over arriving landing drop files."""

from voltlake.streaming.landing import land_streams, landing_stream_counts

__all__ = [
    "land_streams",
    "landing_stream_counts",
]
