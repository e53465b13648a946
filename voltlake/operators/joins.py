"""Lookups onto dimension tables.

All enrichment joins are left outer equi-joins onto a right side that is
unique on the join keys, so the left row count is preserved.  A NULL key can
never match, yet in a shuffle join every NULL-keyed row would hash to the same
reducer (unlinked readings are the typical hot key).  The join therefore has
one more key column: 0 for rows with a full key and for the whole right side,
and a salt above 0 for rows without one, which spreads them over many reducers.
The salt is a hash of the row, so a retried task places every row exactly as
before.

No side is forced to broadcast: dimensions grow with the customer base, so
adaptive execution picks a broadcast only when the measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 1024


def left_lookup(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` left-joined to ``right`` (unique on ``keys``); NULL keys never match."""
    keys = list(keys)
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    salt = F.when(missing, 1 + F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(SALT_BUCKETS))).otherwise(F.lit(0))
    # Always 0, but not a constant: Spark would take a constant out of the join keys.
    zero = F.pmod(F.xxhash64(*keys), F.lit(1))
    lhs = left.withColumn("_salt", salt.cast("long"))
    return lhs.join(right.withColumn("_salt", zero.cast("long")), [*keys, "_salt"], "left").select(
        *left.columns, *[c for c in right.columns if c not in keys])


def key_exists(left: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's (non-null) key occurs in ``keys_df``."""
    keys = list(keys)
    marks = keys_df.select(*keys).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    ).distinct().withColumn(flag, F.lit(True))
    joined = left_lookup(left, marks, keys)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
