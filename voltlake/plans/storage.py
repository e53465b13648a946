"""Writing and re-reading stored tables.

Jobs store their layers as Parquet under the warehouse folder (see
:func:`voltlake.session.warehouse`).  Writing a layer and reading it back also
cuts the lineage, so later steps of a job start from files instead of
re-running the plan that made them; that survives lost executors, unlike
cached blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # with the written schema, as a partitioned table without rows has no file to infer it from
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored there."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise
