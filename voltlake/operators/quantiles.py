"""Exact and approximate quantiles of a numeric column.

Spark's exact ``percentile`` merges every distinct value into one buffer in a
single task.  :class:`ValueHistogram` instead selects order statistics in a
distributed way:

1. count rows per distinct value (combined map-side, so a value held by a
   third of all rows is one histogram entry);
2. range-partition the histogram by value, tag each row with its range
   partition and checkpoint it, so the ranges stay fixed for the passes below;
3. per-partition row totals (one small row per partition) give each
   partition's rank offset on the driver;
4. only the partitions holding the wanted ranks are scanned again, with a
   running sum inside each such partition.

The histogram also answers counts and sums (rows, zeros, negatives, mean)
without another scan of the source.  Quantiles interpolate linearly between
the order statistics at positions ``p * (n - 1)`` (0-based), as
``percentile`` does; the median of an even count is the mean of the two
middle values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import materialize


class ValueHistogram:
    """Rows per distinct value of one column, range-partitioned and materialized.

    ``frame`` has columns ``v`` (the value, NULL for missing), ``c`` (rows) and
    ``pid`` (its value-range partition; partitions follow value order).
    """

    def __init__(self, df: DataFrame, column: str):
        hist = (
            df.select(F.col(column).cast("double").alias("v"))
            .groupBy("v")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        # No explicit partition count: adaptive execution may merge adjacent
        # ranges of a small histogram, and merged ranges stay in value order.
        ranged = hist.repartitionByRange("v").withColumn("pid", F.spark_partition_id())
        self.frame = materialize(ranged)
        self._parts: list[tuple[int, int, int]] | None = None

    def _offsets(self) -> list[tuple[int, int, int]]:
        """(partition, first 0-based rank, rows) over non-null, non-NaN values, in value order."""
        if self._parts is None:
            stats = (
                self.frame.where(F.col("v").isNotNull() & ~F.isnan("v"))
                .groupBy("pid")
                .agg(F.sum("c").alias("n"), F.min("v").alias("lo"))
                .orderBy("lo")
                .collect()
            )
            acc, parts = 0, []
            for r in stats:
                parts.append((r["pid"], acc, r["n"]))
                acc += r["n"]
            self._parts = parts
        return self._parts

    def quantiles(self, probs: Sequence[float]) -> list[float | None]:
        """Exact linearly interpolated quantiles of the non-null values."""
        for p in probs:
            if not 0.0 <= p <= 1.0:
                raise ValueError(f"quantile probability out of range: {p}")
        parts = self._offsets()
        total = sum(n for _, _, n in parts)
        if total == 0:
            return [None for _ in probs]

        def locate(rank: int) -> tuple[int, int]:
            for pid, first, n in parts:
                if first <= rank < first + n:
                    return pid, rank - first
            raise AssertionError("rank outside histogram")

        positions = []
        wanted: dict[int, tuple[int, int]] = {}
        for p in probs:
            pos = p * (total - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            positions.append((pos, lo, hi))
            wanted[lo] = locate(lo)
            wanted[hi] = locate(hi)

        running = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        upto = F.col("upto")
        hits = [
            (F.col("pid") == pid) & (upto - F.col("c") <= local) & (upto > local)
            for pid, local in wanted.values()
        ]
        rows = (
            self.frame.where(F.col("v").isNotNull() & ~F.isnan("v"))
            .where(F.col("pid").isin(sorted({pid for pid, _ in wanted.values()})))
            .withColumn("upto", F.sum("c").over(running))
            .where(reduce(lambda a, b: a | b, hits))
            .select("pid", "v", "c", "upto")
            .collect()
        )
        value_at = {}
        for rank, (pid, local) in wanted.items():
            value_at[rank] = next(
                r["v"] for r in rows if r["pid"] == pid and r["upto"] - r["c"] <= local < r["upto"]
            )
        out: list[float | None] = []
        for pos, lo, hi in positions:
            a, b = value_at[lo], value_at[hi]
            out.append(a if hi == lo else a + (pos - lo) * (b - a))
        return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Exact linearly interpolated quantiles of the non-null values of ``column``."""
    return ValueHistogram(df, column).quantiles(probs)


def approx_quantile_columns(column: str, probs: Sequence[float], accuracy: int = 10000) -> list:
    """``percentile_approx`` expressions; rank error at most ``1/accuracy`` of n."""
    arr = F.percentile_approx(F.col(column), list(probs), accuracy)
    return [arr[i] for i in range(len(probs))]
