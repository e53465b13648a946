"""Near duplicates by SimHash fingerprints, joined through a grid of bit counts.

A fingerprint is cut into segments of two bits, and the number of set bits in
each segment places it on a grid.  One differing bit moves a fingerprint by one
step at most, so the Manhattan distance of two grid points is never above the
number of differing bits.  Each fingerprint enters its own grid point and the
points one step away: any two within two steps then meet in some point.

Most grid points hold a single fingerprint and are dropped.  In the others the
fingerprints are compared exactly: two of them differ in at most two bits if,
and only if, one bit pattern lies within one flip of both.  Fingerprints are
grouped by these patterns instead of in pairs, so a large group of similar
documents costs no more per document than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import schema_with
from voltlake.llm.ngram_join import connected
from voltlake.session import materialize

WORDS = 3
SEED = 42
SEGMENTS = 32  # of two bits each
SPREAD = 32  # parts that the documents of one fingerprint are dealt into

_BLOCK = 1 << 16  # shingles whose bits are counted at once
_STEPS = 3 ** np.arange(SEGMENTS, dtype=np.int64)  # a segment has zero, one or two set bits
_SHIFTS = np.arange(0, 2 * SEGMENTS, 2, dtype=np.uint64)


def fingerprint(text: bytes, size: int = WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text over its word shingles, repeats included.

    A-Z is lower-cased, and words are runs of anything but ASCII white space.
    With fewer than ``size`` words the whole sequence is the only shingle; a text without words gives 0.
    """
    words = text.lower().split()
    many = max(len(words) - size + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    for first in range(0, many, _BLOCK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + size]), SEED) for k in range(first, min(first + _BLOCK, many))]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > many).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS) -> DataFrame:
    """``key`` and ``print`` (the fingerprint as a signed number) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [key, "print"])

    rows = docs.select(F.col(key), F.col(text).cast("string").cast("binary").alias("_text"))
    return rows.mapInArrow(run, schema_with(rows.drop("_text"), "print long"))


def _counts(prints: np.ndarray) -> np.ndarray:
    """Set bits of each segment, one row for each fingerprint."""
    pairs = prints.view(np.uint64)[:, None] >> _SHIFTS & np.uint64(3)
    return np.array([0, 1, 1, 2])[pairs]


def grid_points(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid points within one step of each fingerprint, as ``(row, point)``."""
    counts = _counts(prints)
    home = counts @ _STEPS
    rows, points = [np.arange(len(prints))], [home]
    for inside, step in ((counts < 2, _STEPS), (counts > 0, -_STEPS)):
        row, segment = np.nonzero(inside)
        rows.append(row)
        points.append(home[row] + step[segment])
    return np.concatenate(rows), np.concatenate(points)


def near_patterns(prints: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit patterns at ``points`` that differ from the fingerprint beside it in one bit at most, as ``(row, pattern)``."""
    step = points - _counts(prints) @ _STEPS
    own = np.flatnonzero(step == 0)
    rows, patterns = [own], [prints[own]]
    moved = np.flatnonzero(step)
    segment = np.searchsorted(_STEPS, np.abs(step[moved]))
    for half in (0, 1):
        bit = np.uint64(1) << (_SHIFTS[segment] + np.uint64(half))
        old = prints[moved].view(np.uint64)
        fits = (old & bit == 0) == (step[moved] > 0)
        rows.append(moved[fits])
        patterns.append((old ^ bit)[fits].view(np.int64))
    return np.concatenate(rows), np.concatenate(patterns)


def linked_prints(prints: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect the distinct fingerprints ``print`` wherever two differ in one or two bits."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            row, point = grid_points(own)
            yield pa.RecordBatch.from_arrays([pa.array(point), pa.array(own[row])], ["point", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            row, pattern = near_patterns(own, point)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(own[row])], ["pattern", "print"])

    # A fingerprint makes about 50 rows, so a few small partitions of them would be merged too far.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entered = prints.repartition(tasks).mapInArrow(enter, "point long, print long")
    shared = entered.groupBy("point").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low < high")
    # Spark takes the rows entered for as few as the fingerprints and would broadcast them, so the join is named.
    met = entered.hint("merge").join(shared.select("point"), "point").mapInArrow(compare, "pattern long, print long")
    # at most 65 fingerprints lie within one flip of a pattern
    near = met.groupBy("pattern").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
    return near.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a < b").distinct()


def group_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by at most two differing bits.

    Returns one row per row of ``docs``: ``key``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest key of its group.  Texts without
    words have fingerprint 0 and form a group like any other.  Repeated keys
    are rows of their own; a null key joins its group but never names it, so
    a group of null keys alone has a null ``component_id``.  Other columns of ``docs`` are not read.
    """
    named = fingerprints(docs, key, text, size).withColumnRenamed(key, "_key") \
        .withColumn("_spread", F.pmod(F.xxhash64("_key"), F.lit(SPREAD)))
    named = materialize(named)
    # One row stands for many copies, yet a fingerprint keeps several, so that copies can be joined in several tasks.
    parts = named.groupBy("print", "_spread").agg(F.min("_key").alias("low"))
    groups = connected(linked_prints(parts.select("print").distinct()))
    parts = materialize(parts.join(groups.withColumnRenamed("node", "print"), "print", "left")
                        .withColumn("component", F.coalesce("component", "print"))
                        .withColumn("_part", F.pmod(F.xxhash64("print", "_spread"), F.lit(SPREAD))))
    some = parts.groupBy("component", "_part").agg(F.min("low").alias("low"))
    least = some.groupBy("component").agg(F.min("low").alias("component_id"))
    least = some.select("component", "_part").join(least, "component")
    parts = parts.join(least, ["component", "_part"]).select("print", "_spread", "component_id")
    return named.join(parts, ["print", "_spread"]) \
        .select(F.col("_key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
