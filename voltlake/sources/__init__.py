"""Feed specifications and landing readers."""

from voltlake.sources.feeds import FEED_NAMES, FEEDS, UTILITIES, FeedSpec, feed_spec
from voltlake.sources.landing import (
    MissingColumnError,
    landing_file_counts,
    normalize_headers,
    read_csv_drops,
    read_csv_root,
    read_feeds,
    read_landing_table,
    to_feed_schema,
)

__all__ = [
    "FEEDS",
    "FEED_NAMES",
    "UTILITIES",
    "FeedSpec",
    "MissingColumnError",
    "feed_spec",
    "landing_file_counts",
    "normalize_headers",
    "read_csv_drops",
    "read_csv_root",
    "read_feeds",
    "read_landing_table",
    "to_feed_schema",
]
