"""Key-based merges for incremental loads (upsert without a table format).

Plain Parquet has no ``MERGE INTO``, so a merge is expressed as: stored rows
whose key the update lacks, plus the update's rows.  Keys compare with NULLs
equal (``<=>``), which Spark still plans as an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame



def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows with keys absent from ``updates``, plus every update row.

    ``updates`` must already be unique on ``keys``.
    """
    keys = list(keys)
    upd_keys = updates.select(*keys).distinct()
    cond = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(upd_keys[k]) for k in keys])
    kept = stored.join(upd_keys, cond, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))
