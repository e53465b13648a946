"""The conformed (standardized) layer, built lazily over one landing root.

:class:`Layers` holds the plans every job shares.  Nothing runs until a job
acts on a DataFrame; within one job Catalyst sees one plan and reuses
identical shuffles.  Conformed rows keep ``src_file`` and ``src_line`` so the
file-order rules (first record wins, peak/pit ties) can be applied anywhere
downstream; published tables drop them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators.conform import (
    attach_meter_service_point,
    conform_meters,
    conform_readings,
    conform_service_points,
)
from voltlake.operators.dedup import pick_per_key
from voltlake.schemas import (
    INTERVAL_COLUMNS,
    INTERVAL_KEY,
    METER_COLUMNS,
    METER_KEY,
    SERVICE_POINT_COLUMNS,
    SERVICE_POINT_KEY,
    UTILITY1,
    UTILITY2,
)
from voltlake.session import use_utc
from voltlake.sources.landing import read_feeds

# Utility 2 readings get their service point from their meter, so within
# that utility the reading key reduces to these columns.  Its starts are only
# dates, so the meter tells more rows apart and comes first in the sort.
U2_READING_KEY = ("meter_id", "interval_start_ts", "channel", "utility_id")


class Layers:
    """Landing feeds and conformed tables of one landing root."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    @cached_property
    def feeds(self) -> dict[tuple[str, str], DataFrame]:
        return read_feeds(self.spark, self.root)

    def raw(self, utility: str, feed: str) -> DataFrame:
        return self.feeds[(utility, feed)]

    # -- per-record conformed feeds (one row per raw record, with lineage) --

    def service_point_records(self, utility: str) -> DataFrame:
        return conform_service_points(self.raw(utility.lower(), "service_points"), utility)

    def meter_records(self, utility: str) -> DataFrame:
        return conform_meters(self.raw(utility.lower(), "meters"), utility)

    def reading_records(self, utility: str) -> DataFrame:
        """Parsed readings; utility 2 rows have no service point yet."""
        return conform_readings(self.raw(utility.lower(), "intervals"), utility)

    # -- conformed tables (first record in file order per key, with lineage) --

    @cached_property
    def service_points(self) -> DataFrame:
        both = self.service_point_records(UTILITY1).unionByName(self.service_point_records(UTILITY2))
        return pick_per_key(both, SERVICE_POINT_KEY)

    @cached_property
    def meters(self) -> DataFrame:
        both = self.meter_records(UTILITY1).unionByName(self.meter_records(UTILITY2))
        return pick_per_key(both, METER_KEY)

    def u2_readings_linked(self) -> DataFrame:
        """Every utility 2 reading record with its meter's service point."""
        return attach_meter_service_point(self.reading_records(UTILITY2), self.meters)

    def intervals(self, last: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
        """Conformed readings: one row per reading key, first (or last) record wins.

        Has all columns, or the key and ``columns``.

        Utility 2 readings are deduplicated on (meter, start, channel) before
        the meter lookup - the service point is a function of the meter - so
        the lookup join sees one row per reading key instead of every re-sent
        sub-daily record.
        """
        u1 = pick_per_key(self.reading_records(UTILITY1), INTERVAL_KEY, last=last, columns=columns)
        u2 = pick_per_key(self.reading_records(UTILITY2), U2_READING_KEY, last=last,
                          columns=None if columns is None else ("service_point_id", *columns))
        u2 = attach_meter_service_point(u2, self.meters)
        return u1.unionByName(u2)

    @cached_property
    def first_intervals(self) -> DataFrame:
        return self.intervals(last=False)

    def readings(self, *columns: str) -> DataFrame:
        """The reading key and ``columns`` of :attr:`first_intervals`, without the cost of its other columns."""
        if "first_intervals" in self.__dict__:  # built or stored for the whole job
            return self.first_intervals.select(*INTERVAL_KEY, *columns)
        return self.intervals(columns=columns)


# Published column lists (lineage dropped) of the conformed tables.
PUBLISHED = {
    "service_points": SERVICE_POINT_COLUMNS,
    "meters": METER_COLUMNS,
    "intervals": INTERVAL_COLUMNS,
}
