"""Continuous landing of the six feeds.

Each feed is one streaming query from its drop folder to a Parquet landing
table.  The file sink commits each micro-batch exactly once (its
``_spark_metadata`` log), and the query checkpoint records which files were
read, so a stop at any point followed by a restart neither loses nor repeats
a file or record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlake.sources.feeds import FEED_NAMES, UTILITIES
from voltlake.sources.landing import landing_file_counts
from voltlake.streaming.sources import feed_schema, read_drop_stream


def land_streams(
    spark: SparkSession,
    sources: dict[tuple[str, str], str],
    out_root: str,
    checkpoint_root: str,
    until_caught_up: bool = True,
    files_per_batch: dict[tuple[str, str], int] | None = None,
) -> dict[tuple[str, str], DataFrame]:
    """Run one landing stream per feed; return the landed tables.

    ``sources`` maps (utility, feed) to its drop folder.  With
    ``until_caught_up`` each stream processes every file available now and
    stops (``availableNow``); otherwise the streams keep running and are
    returned untouched for the caller to manage.  ``files_per_batch`` tells how many
    files a drop of each feed has, if more than one.
    """
    queries = []
    for u in UTILITIES:
        for f in FEED_NAMES:
            table = f"{u}_{f}"
            stream = read_drop_stream(spark, sources[(u, f)], u, f, (files_per_batch or {}).get((u, f), 1))
            writer = (
                stream.writeStream.format("parquet")
                .option("path", f"{out_root}/{table}")
                .option("checkpointLocation", f"{checkpoint_root}/{table}")
                .queryName(f"landing_{table}")
            )
            writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
            queries.append(writer.start())
    if until_caught_up:
        for q in queries:
            q.awaitTermination()
    return {(u, f): spark.read.schema(feed_schema(u, f)).parquet(f"{out_root}/{u}_{f}") for u in UTILITIES for f in FEED_NAMES}


def landing_stream_counts(
    spark: SparkSession, sources: dict[tuple[str, str], str], out_root: str, checkpoint_root: str,
    files_per_batch: dict[tuple[str, str], int] | None = None,
) -> DataFrame:
    """Land every available drop file, then count records per landed file."""
    return landing_file_counts(land_streams(spark, sources, out_root, checkpoint_root, files_per_batch=files_per_batch))
