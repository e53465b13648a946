"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Setting that names the root folder for tables the jobs store.
WAREHOUSE_CONF = "voltlake.warehouse"
# Layout version of stored tables and job state; bumped when their meaning
# changes, so a job never resumes from state an older layout wrote.
LAYOUT_VERSION = "v4"


# The JVM never compiles a method above this many bytes, and Spark would make one of all parse steps of a reading.
COMPILED_BYTES = 8000
# Lookups onto tables with less than this in every partition hash them, and need not sort the readings.
HASHED_LOOKUP = "64m"
# Readings are stored in a few bytes each, so one task would hold tens of millions of them from files of the usual split size.
SPLIT_BYTES = "16m"
# Shuffles start with so many partitions, and small ones are joined up to this size.  With fewer, each would hold ever
# more readings, until a task spills them to disk or runs out of memory.
SHUFFLE_PARTITIONS = 200
SHUFFLE_BYTES = "32m"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and set the session up for parsing and lookups of many readings.

    Buckets are UTC calendar periods and bucket bounds are naive UTC, and
    Spark truncates and converts timestamps in the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_BYTES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", HASHED_LOOKUP)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", SHUFFLE_PARTITIONS)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext handle
        return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def warehouse(spark: SparkSession, root: str | None = None, *parts: str) -> str:
    """Folder for stored tables.

    ``voltlake.warehouse`` when set, else a folder inside the shared checkpoint
    folder, else one inside the session's SQL warehouse folder.  When ``root`` (the landing folder a job reads) is given, tables
    are kept apart per input so jobs over different inputs never mix.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if ckpt:
            base = ckpt.rstrip("/") + "/voltlake-warehouse"
        else:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/voltlake"
    path = f"{base.rstrip('/')}/{LAYOUT_VERSION}"
    if root is not None:
        tag = hashlib.sha1(os.path.abspath(root).encode() if "://" not in root else root.encode()).hexdigest()[:12]
        path = f"{path}/input-{tag}"
    for p in parts:
        path = f"{path}/{p}"
    return path


def store_scratch(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a written scratch table, which packs wide rows better than a checkpoint."""
    path = warehouse(df.sparkSession, None, "_scratch", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: a reliable checkpoint, or a written scratch table.

    Uses ``checkpoint()`` when the session names a checkpoint folder; otherwise
    writes the rows under the warehouse folder and reads them back.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return store_scratch(df)
