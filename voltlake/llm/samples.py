"""Bounded training samples of labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int):
    """Whether ``crc32(key as text) mod folds`` is ``fold``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, classes: Sequence[int], per_class: int,
                    max_bytes: int, key: str = "doc_id", text: str = "text") -> pa.Table:
    """Up to ``per_class`` documents of each value of ``label``, as columns ``text`` and ``label``.

    The bounds keep the table small enough for one machine: ``per_class`` rows
    for each of ``classes``, in the order of a hash of the key, and only texts
    of at most ``max_bytes``.  Of documents with the same key, the text that
    sorts first is taken.  Rows without key, label or text are left out.
    """
    chosen = None
    for value in classes:
        part = labels.where(F.col(label) == value).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")) \
            .where("_key is not null").dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("text")) \
        .where(F.octet_length("text") <= max_bytes)
    # at most len(classes) * per_class small rows
    return texts.join(F.broadcast(chosen), "_key").groupBy("_key", "label").agg(F.min("text").alias("text")) \
        .orderBy("_key", "label").select("text", "label").toArrow()
