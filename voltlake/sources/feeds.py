"""Declared landing feeds: which columns each utility sends.

A feed is one (utility, table) pair.  Column names are given after header
normalization (trimmed, lower-cased).  Required columns must be present or
landing fails; optional ones become NULL when absent.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedSpec:
    utility: str
    feed: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    order: tuple[str, ...] = ()  # of all columns as sent, where it is not required before optional

    @property
    def table(self) -> str:
        """Landing table name, e.g. ``utility2_intervals``."""
        return f"{self.utility}_{self.feed}"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.order or self.required + self.optional


FEEDS: dict[tuple[str, str], FeedSpec] = {
    ("utility1", "service_points"): FeedSpec(
        "utility1",
        "service_points",
        required=(
            "service_point_id",
            "service_point_number",
            "service_point_street",
            "service_point_city",
            "service_point_zip",
            "service_point_state",
        ),
        optional=("installed_at", "removed_at", "created", "updated"),
    ),
    ("utility1", "meters"): FeedSpec(
        "utility1",
        "meters",
        required=("meter_id",),
        optional=("meter_type", "meter_category"),
    ),
    ("utility1", "intervals"): FeedSpec(
        "utility1",
        "intervals",
        required=(
            "service_delivery_point_id",
            "meter_id",
            "channel",
            "duration",
            "value",
            "quality",
            "timestamp",
        ),
        optional=("last_update_time", "exported_at"),
    ),
    ("utility2", "service_points"): FeedSpec(
        "utility2",
        "service_points",
        required=(
            "premise_id",
            "premise_house_num",
            "premise_street",
            "premise_city",
            "premise_zip",
            "premise_region",
        ),
        optional=("premise_house_supp", "created_date"),
        order=(
            "premise_id",
            "premise_house_num",
            "premise_street",
            "premise_house_supp",
            "premise_city",
            "premise_zip",
            "premise_region",
            "created_date",
        ),
    ),
    ("utility2", "meters"): FeedSpec(
        "utility2",
        "meters",
        required=("meter_id", "meter_number", "premise_id"),
        optional=("meter_type", "meter_channel", "installed_at", "removed_at", "created", "updated"),
        order=(
            "meter_id",
            "meter_number",
            "meter_type",
            "premise_id",
            "meter_channel",
            "installed_at",
            "removed_at",
            "created",
            "updated",
        ),
    ),
    ("utility2", "intervals"): FeedSpec(
        "utility2",
        "intervals",
        required=("meter_id", "timestamp", "duration", "value", "quality", "channel"),
    ),
}

UTILITIES = ("utility1", "utility2")
FEED_NAMES = ("service_points", "meters", "intervals")


def feed_spec(utility: str, feed: str) -> FeedSpec:
    try:
        return FEEDS[(utility, feed)]
    except KeyError:
        raise KeyError(f"unknown feed {utility}/{feed}") from None
