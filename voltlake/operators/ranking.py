"""Ranks within groups of any size.

A window over a group puts the whole group into one task.  Here the rows are
range-partitioned in rank order, so a large group covers many partitions.
Each partition ranks its own part of a group, and one small row per partition
and group tells how many rows of the group lie before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import materialize


def ranked(df: DataFrame, groups: Sequence[str], value: str, then: Sequence[str] = ()) -> DataFrame:
    """Add ``place`` and ``rank`` of every row in its group, by ascending ``value``.

    ``rank`` is 1 plus the number of rows with a smaller value, so ties share
    it, also where they lie in different partitions.  ``place`` counts from 1
    without ties: equal values follow the columns ``then``, and rows equal in
    those too come in any order.  Nulls come first and equal each other, in the groups as
    well.  With ``then``, a value that many rows share is spread over partitions.
    """
    order = [value, *then]
    rows = df.repartitionByRange(*[F.col(c) for c in (*groups, *order)]) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_group", F.struct(F.lit(0), *groups))
    inside = Window.partitionBy("_part", "_group")
    rows = materialize(rows.withColumn("place", F.row_number().over(inside.orderBy(*order)).cast("long"))
                       .withColumn("rank", F.rank().over(inside.orderBy(value)).cast("long")))

    worth = F.struct(value)
    parts = rows.groupBy("_part", "_group").agg(
        F.count("*").alias("many"), F.min(worth).alias("low"), F.max(F.struct(worth.alias("high"), "rank")).alias("last"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("many").over(earlier), F.lit(0)))
    # The lowest value of a partition may have begun as the highest value of an earlier one.
    begun = parts.groupBy("_group", F.col("last.high").alias("low")).agg(F.min(F.col("before") + F.col("last.rank")).alias("begun"))
    parts = parts.join(begun, ["_group", "low"], "left").select("_part", "_group", "low", "before", "begun")

    rank = F.when(worth == F.col("low"), F.coalesce("begun", F.col("before") + 1)).otherwise(F.col("before") + F.col("rank"))
    return rows.join(parts, ["_part", "_group"]) \
        .select(*df.columns, (F.col("before") + F.col("place")).alias("place"), rank.alias("rank"))
