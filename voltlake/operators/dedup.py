"""Deterministic deduplication in file order.

``dropDuplicates`` keeps an arbitrary row, so it cannot express "first record
wins".  Here each key keeps the row with the smallest (or largest) ordering
struct of order columns and row, as one aggregation: Spark combines duplicates map-side before the
shuffle, so a key repeated a million times (a chatty meter, a re-sent file)
moves one row per map task, not a million.  Grouping treats NULL key parts as
equal, so all rows with a missing key part form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.schemas import LINEAGE


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LINEAGE,
    last: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row first (or ``last``) by ``order``.

    Keeps all columns, or the keys and ``columns``.  A picked row moves as a
    whole, so Spark cannot drop columns that a caller does not read: name the wanted ones.
    """
    keys = list(keys)
    wanted = [c for c in df.columns if columns is None or c in keys or c in columns]
    payload = [c for c in wanted if c not in keys]
    if not payload:
        return df.select(*wanted).distinct()
    # structs compare field by field, so the order columns decide
    row = F.struct(*order, *[c for c in payload if c not in order])
    picked = df.groupBy(*keys).agg((F.max(row) if last else F.min(row)).alias("_row"))
    return picked.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in wanted])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LINEAGE) -> DataFrame:
    """Keep the first record in file order per key, even when later ones differ."""
    return pick_per_key(df, keys, order, last=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LINEAGE) -> DataFrame:
    """Keep the last record in file order per key (last write wins)."""
    return pick_per_key(df, keys, order, last=True)
