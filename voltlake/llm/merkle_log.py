"""Merkle manifest of a dataset, kept as an append log of tree nodes.

The leaves of a tree are dealt into aligned blocks of ``2**LEVELS``.  One
builder per block reads its leaves in order and appends every node when it is
complete, so parents follow their children: the log is in postorder.  The last
node of each block is a leaf of the next storey, until one node per tree
remains.  The roots of all trees are the leaves of one more tree.

The size of a subtree follows from its number of leaves.  So does the place of
any node in the log: the nodes before its first leaf, plus the size of its own subtree.
A proof takes the siblings of a leaf straight from their places.

A digest is the lower-case hex SHA-256 of the joined hex digests below it.  A
node without a sibling still gets a parent while its level has other nodes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.operators.ranking import ranked

LEVELS = 10  # of a block; it has a leaf for each path down
_DIGEST = 32  # bytes of a stored digest


class Manifest(NamedTuple):
    """A built manifest.

    ``rows`` are the rows it covers with their ``tree`` and 0-based ``place``;
    ``storeys`` and ``top`` are the logs of the trees and of the tree over
    their roots, in blocks of ``levels``; ``subroots`` has each tree's root and place in the upper tree.
    """

    rows: DataFrame
    storeys: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    root: str | None
    levels: int


def digest_row(columns: Sequence[str]) -> Column:
    """Digest of a row: every value as byte count, colon and UTF-8 text, a null as ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels between ``leaves`` and their root."""
    return (leaves - 1).bit_length()


def append_nodes(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes over ``leaves``, up to ``levels`` above them, in the order in which they are complete."""
    log: list[str] = []
    waiting = [""] * (levels + 1)  # the last left sibling of each level
    for place, digest in enumerate(leaves):
        log.append(digest)
        level = 0
        while level < levels and place >> level & 1:
            digest = _hash(waiting[level], digest)
            log.append(digest)
            level += 1
        waiting[level] = digest
    open_node = None
    for level in range(levels):
        if len(leaves) >> level & 1:
            open_node = _hash(waiting[level], *([open_node] if open_node else []))
        elif open_node:
            open_node = _hash(open_node)
        else:
            continue
        log.append(open_node)
    return log


def node_position(level: int, place: int, leaves: int) -> int:
    """Where the log of a block with ``leaves`` leaves has the node at ``place`` of ``level``."""
    first = place << level
    own = min(1 << level, leaves - first)
    before = 2 * first - first.bit_count()
    return before + sum(-(-own >> k) for k in range(level + 1)) - 1


def _build(leaves: DataFrame, folder: str, levels: int) -> tuple[list[DataFrame], DataFrame | None]:
    """Write the logs over ``leaves`` (``tree, place, many, digest``); return them by storey, and the root of each tree.

    ``many`` is the number of leaves of the tree.
    """
    spark, storeys, roots, size = leaves.sparkSession, [], None, 1 << levels
    schema = StructType([leaves.schema["tree"], *StructType.fromDDL("block long, many long, log binary").fields])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []
        for batch in batches:
            for row, (place, many, digest) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("place", "many", "digest")])):
                held.append(digest)
                if place + 1 == many or (place + 1) % size == 0:
                    # only the last storey of a tree ends at a single node
                    log = bytes.fromhex("".join(append_nodes(held, height(many) if many <= size else levels)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("tree").slice(row, 1), pa.array([place // size]), pa.array([many]), pa.array([log])],
                        ["tree", "block", "many", "log"])
                    held = []

    while True:
        path = f"{folder}/storey={len(storeys)}"
        block = F.floor(F.col("place") / size)
        leaves.repartition("tree", block).sortWithinPartitions("tree", "place").mapInArrow(build, schema).write.parquet(path)
        logs = spark.read.schema(schema).parquet(path)
        storeys.append(logs)
        last = F.lower(F.hex(F.expr(f"substring(log, -{_DIGEST}, {_DIGEST})"))).alias("digest")
        ended = logs.where(F.col("many") <= size).select("tree", last)
        roots = ended if roots is None else roots.unionByName(ended)
        leaves = logs.where(F.col("many") > size).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("many") / size).alias("many"), last)
        if leaves.isEmpty():
            return storeys, roots


def build_manifest(rows: DataFrame, group: str, order: str, digest: str, folder: str, levels: int = LEVELS) -> Manifest:
    """Build a tree for each value of ``group`` and one tree over their roots, and store the logs in ``folder``.

    ``rows`` has a digest for each row.  The leaves of a tree ascend by
    ``order``, with nulls first, and then by digest; the trees ascend by
    ``group``, nulls first.  Repeated rows are leaves of their own.  A table without rows has no root.
    """
    folder = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    packed = rows.select(F.struct(F.col(group)).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                         F.struct("*").alias("row"))
    placed = ranked(packed, ["tree"], "order", ["digest"])
    placed = placed.select("tree", (F.col("place") - 1).alias("place"), "digest", "row")
    # ranked rows are stored already; counts are one row per tree
    many = placed.groupBy("tree").agg(F.count("*").alias("many"))
    storeys, subroots = _build(placed.join(many, "tree").select("tree", "place", "many", "digest"), f"{folder}/trees", levels)

    upper = ranked(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("inner"), F.col("digest").alias("subroot")), ["all"], "inner")
    upper = upper.select(F.struct("all").alias("tree"), (F.col("place") - 1).alias("place"), "inner", "subroot")
    trees = upper.count()
    top, roots = _build(upper.select("tree", "place", F.lit(trees).cast("long").alias("many"), F.col("subroot").alias("digest")),
                        f"{folder}/top", levels)
    found = roots.select("digest").take(1)
    return Manifest(placed, storeys, upper, top, found[0].digest if found else None, levels)


def _siblings(blocks: DataFrame, wanted: DataFrame, levels: int) -> DataFrame:
    """Add ``proof`` to the ``wanted`` leaves (``tree, place`` and any others).

    ``blocks`` has the logs of a storey with the ``above`` part of their proofs
    and the ``subroot`` of their tree, which every leaf takes over.
    Every task reads the log of a block, then the leaves wanted from it.
    """
    size = 1 << levels
    others = [c for c in wanted.columns if c not in ("tree", "place")]
    leaves = wanted.select("tree", F.floor(F.col("place") / size).alias("block"), "place", F.struct("place", *others).alias("leaf"))
    logs = blocks.select("tree", "block", F.lit(-1).cast("long").alias("place"), "many", "log", "above", "subroot")
    both = logs.unionByName(leaves, allowMissingColumns=True).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    schema = StructType([both.schema["tree"], both.schema["leaf"], *StructType.fromDDL("proof array<string>, subroot string").fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log, above, subroot, own, steps = b"", [], None, 0, 0
        for batch in batches:
            rows, proofs, subroots = [], [], []
            for row, place in enumerate(batch.column("place").to_pylist()):
                if place < 0:
                    log, above, subroot, many = (batch.column(c)[row].as_py() for c in ("log", "above", "subroot", "many"))
                    own = min(size, many - size * batch.column("block")[row].as_py())
                    steps = height(many) if many <= size else levels
                    continue
                proof = []
                for level in range(steps):
                    node = (place % size) >> level
                    if (node ^ 1) << level < own:
                        at = _DIGEST * node_position(level, node ^ 1, own)
                        proof.append("RL"[node & 1] + log[at : at + _DIGEST].hex())
                    else:
                        proof.append("")
                rows.append(row)
                proofs.append(proof + above)
                subroots.append(subroot)
            took = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree").take(took), batch.column("leaf").take(took), pa.array(proofs, pa.list_(pa.string())),
                 pa.array(subroots, pa.string())],
                ["tree", "leaf", "proof", "subroot"])

    return both.mapInArrow(find, schema).select("tree", "leaf.*", "proof", "subroot")


def _prove(storeys: list[DataFrame], tops: DataFrame, wanted: DataFrame, levels: int) -> DataFrame:
    """Proofs of ``wanted`` leaves; ``tops`` has the ``subroot`` of every tree and the proof ``above`` it."""
    above, size = None, 1 << levels
    for storey in reversed(range(len(storeys))):
        logs = storeys[storey]
        blocks = logs.where(F.col("many") <= size).join(tops, "tree")
        if above is not None:
            going = above.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"), "subroot")
            blocks = blocks.unionByName(logs.where(F.col("many") > size).join(going, ["tree", "block"]))
        leaves = wanted if storey == 0 else storeys[storey - 1].where(F.col("many") > size).select("tree", F.col("block").alias("place"))
        above = _siblings(blocks, leaves, levels)
    return above


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every row of the manifest with its ``subroot`` and its ``proof`` up to the root.

    A proof has one entry for each level: ``L`` or ``R``, the side of the
    sibling, and its digest; an empty entry where a node has no sibling.
    """
    apex = manifest.subroots.select("tree").distinct().select(
        "tree", F.array().cast("array<string>").alias("above"), F.lit(manifest.root).cast("string").alias("subroot"))
    upper = _prove(manifest.top, apex, manifest.subroots.select("tree", "place", "inner", F.col("subroot").alias("own")), manifest.levels)
    tops = upper.select(F.col("inner").alias("tree"), F.col("proof").alias("above"), F.col("own").alias("subroot"))
    return _prove(manifest.storeys, tops, manifest.rows.select("tree", "place", "row"), manifest.levels).select("row.*", "subroot", "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    def step(own: Column, entry: Column) -> Column:
        other = F.substring(entry, 2, 2 * _DIGEST)
        return F.sha2(F.when(F.startswith(entry, F.lit("L")), F.concat(other, own)).otherwise(F.concat(own, other)), 256)

    return F.aggregate(proof, digest, step)


def proof_digest(proof: Column) -> Column:
    """Digest of the siblings in a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda entry: F.substring(entry, 2, 2 * _DIGEST)), ""), 256)
