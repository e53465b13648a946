"""Landing: read raw feeds as text with their record lineage.

Two physical forms are supported:

* landing tables - Parquet tables ``<root>/<utility>_<feed>.parquet`` whose
  columns are the source columns as text plus ``src_file`` (drop file path)
  and ``src_line`` (data line in that file, from 1);
* CSV drops - headed CSV files as the utilities send them.  Every cell is
  read as text (no type inference, so ``01234`` keeps its zero) and each
  record is stamped with its file path and data line number.

Either way headers are trimmed and lower-cased, the feed's required columns
are checked, and the result has a fixed all-text schema: the feed's declared
columns, then ``src_file`` and ``src_line``.  Cell text is kept exactly as
sent; missing-cell tokens are handled later, in the conform step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.session import materialize, store_scratch
from voltlake.sources.feeds import FEED_NAMES, UTILITIES, FeedSpec, feed_spec


MAX_CSV_COLUMNS = 64  # a CSV file with more fails


class MissingColumnError(ValueError):
    """A feed lacks a column the pipeline requires."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names (``' SERVICE_POINT_CITY '`` -> ``service_point_city``)."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def to_feed_schema(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Check required columns and project onto the feed's fixed all-text schema."""
    df = normalize_headers(df)
    present = set(df.columns)
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise MissingColumnError(f"{spec.table}: missing required column(s) {missing}")
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in spec.columns
    ]
    cols += [F.col("src_file").cast("string").alias("src_file"), F.col("src_line").cast("long").alias("src_line")]
    return df.select(*cols)


def table_path(root: str, utility: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{utility}_{feed}.parquet"


def read_landing_table(spark: SparkSession, root: str, utility: str, feed: str) -> DataFrame:
    """One landing table on the feed's fixed all-text schema."""
    spec = feed_spec(utility, feed)
    raw = spark.read.parquet(table_path(root, utility, feed))
    lowered = {c.strip().lower() for c in raw.columns}
    if not {"src_file", "src_line"} <= lowered:
        raise MissingColumnError(f"{spec.table}: landing table lacks src_file/src_line")
    return to_feed_schema(raw, spec)


def read_feeds(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """All six landing tables under ``root``, keyed by (utility, feed).  Lazy."""
    return {(u, f): read_landing_table(spark, root, u, f) for u in UTILITIES for f in FEED_NAMES}


def read_csv_drops(spark: SparkSession, path: str | list[str], utility: str, feed: str,
                   multi_line: bool = False, files: str | None = None) -> DataFrame:
    """Read headed CSV drop files of one feed as text, stamped with file and line.

    Columns are matched by the header of each file, so files may order them
    differently; a file without a required column fails the read.  ``src_line``
    is the number of the record in its file, from 1.  With ``multi_line``,
    quoted cells may hold line breaks, and one task reads a whole file; without
    it files are split, and a small table of records per split tells where the
    numbers of each split start.  The files are read once and kept as Parquet.  ``files`` is a pattern of file names to read
    from any depth below ``path``.
    """
    spec = feed_spec(utility, feed)
    cells = [f"_c{i}" for i in range(MAX_CSV_COLUMNS + 1)]
    # A row shorter than the columns read is costly, unless they are a selection: the last column is never read.
    raw = spark.read.schema(", ".join(f"{c} string" for c in [*cells, "_unread"])).option("escape", '"') \
        .option("multiLine", multi_line).csv(path, pathGlobFilter=files, recursiveFileLookup=files is not None)
    # Parquet keeps the many empty columns at hardly any cost.
    stamped = store_scratch(raw.select(
        *cells,
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_rid"),
    ))
    splits = stamped.groupBy("src_file", "_split").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("src_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # the header is record 0
    heads = splits.where("_offset = 0").select("src_file", F.col("_first").alias("_rid"))
    names = F.transform(F.array(*cells), lambda c: F.lower(F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), "^\ufeff", ""))))
    headers = materialize(stamped.join(F.broadcast(heads), ["src_file", "_rid"]).select("src_file", names.alias("_names")))
    _check_headers(headers, spec)
    places = headers.select("src_file", *[F.array_position("_names", c).cast("int").alias(f"_at_{c}") for c in spec.columns])
    # One row for each split of a file, so every task gets them all.
    known = F.broadcast(materialize(splits.join(places, "src_file")))
    lined = stamped.select("src_file", "_split", "_rid", F.array(*cells).alias("_cells")).join(known, ["src_file", "_split"]) \
        .withColumn("src_line", F.col("_offset") + F.col("_rid") - F.col("_first"))
    return lined.where("src_line > 0").select(
        *[F.when(F.col(f"_at_{c}") > 0, F.get("_cells", F.col(f"_at_{c}") - 1)).alias(c) for c in spec.columns],
        "src_file", "src_line")


def _check_headers(headers: DataFrame, spec: FeedSpec) -> None:
    """Fail with the name of a file that lacks a required column or has too many columns."""
    lacking = F.array_except(F.array(*[F.lit(c) for c in spec.required]), "_names")
    bad = headers.select("src_file", lacking.alias("lacking"), (F.get("_names", F.lit(MAX_CSV_COLUMNS)) != "").alias("wide")) \
        .where("wide or size(lacking) > 0").orderBy("src_file").first()
    if bad and bad.lacking:
        raise MissingColumnError(f"{bad.src_file}: missing required column(s) {bad.lacking}")
    if bad:
        raise ValueError(f"{bad.src_file}: more than {MAX_CSV_COLUMNS} columns")


def read_csv_root(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """All six feeds from the CSV files anywhere below ``root``, keyed by (utility, feed).

    A feed's files are named ``<utility>_<feed>*.csv``, and ``src_file`` is their path
    below ``root``.  Addresses and meters may hold line breaks in quoted cells;
    readings hold none, so that their large files can be split.
    """
    root = root.rstrip("/")
    folder = root.split("://")[-1].removeprefix("file:") + "/"
    below = F.substr("src_file", F.instr("src_file", folder) + len(folder))
    return {(u, f): read_csv_drops(spark, root, u, f, f != "intervals", f"{u}_{f}*.csv").withColumn("src_file", below)
            for u in UTILITIES for f in FEED_NAMES}


def landing_file_counts(feeds: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Records and highest line per (utility, feed, src_file)."""
    parts = [
        df.groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("records"), F.max("src_line").alias("max_line"))
        .select(
            F.lit(u).alias("utility"), F.lit(f).alias("feed"), "src_file", "records", "max_line"
        )
        for (u, f), df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
