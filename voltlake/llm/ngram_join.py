"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Sets that similar have nearly equal sizes and differ in few
shingles.  Sizes are therefore cut into bands, and within a band every set is
split by hash into more parts than two linked sets can have differences, so
several parts of two linked sets are equal.  Equal parts put documents into a
common tile; tiles that a common passage has filled are left out where the
others suffice, so a tile holds few documents that do not link.

Inside tiles, hashed bitmaps bound the overlap of two sets from above, and
only pairs within the bound have their sorted shingle arrays intersected.
Documents with equal sets count as one.  In a large tile some pivots are compared
with all others first, and more pivots follow only while the tile still holds
separate groups.  Documents already joined need no comparison, so a group of
copies costs about one comparison each and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from voltlake.llm.arrays import LOWER, WHITE, Spans, Texts, mixed, schema_with, slices, texts_of, words
from voltlake.session import materialize

WORDS = 3
PERCENT = 90
BITMAP_WORDS = 8  # 64-bit words of the bitmap that a set carries through its tiles
WIDE_WORDS = 64  # of the bitmap that candidate pairs are tested with before their shingles are read
PIVOTS = 64  # sets of a tile that are compared with all others first; each further round takes so many times more
BROADCAST_IDS = 2_000_000  # candidate ids sent to every task; more are joined by a shuffle

_PARITY = 64  # bit of a tile that tells neighbouring bands apart; the bits below hold a count
_LABEL_OUT = np.uint64(2**64 - 2 * _PARITY)

_TIMES = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_sets(texts: Texts, size: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z is lower-cased; words are runs of anything but white space.  A text
    with fewer than ``size`` words has its whole word sequence as one shingle,
    and a text without words has none.
    """
    starts, ends, first = words(texts, ~WHITE)
    hashes = np.append(Spans(LOWER[texts.data]).hashes(starts, ends), np.zeros(size, np.uint64))
    many = len(starts)
    joined = np.zeros(many, np.uint64)
    for k in range(size):
        joined = mixed(joined + hashes[k : k + many] * _TIMES[k % 3] + np.uint64(k))
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            own = np.sort(joined[a : b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            own = np.full(int(b > a), b - a, np.uint64)
            for h in hashes[a:b]:
                own = mixed(own * _TIMES[:1] + h)
            out.append(own)
    return out


def _set_id(own: np.ndarray) -> np.uint64:
    """The same number for equal sets."""
    return mixed(mixed(own).sum(keepdims=True) + np.uint64(len(own)))[0]


def _bitmaps(sets: list[np.ndarray], size: int) -> pa.Array:
    """A bitmap of ``size`` 64-bit words for each set."""
    bits = np.zeros((len(sets), 64 * size), bool)
    for row, own in zip(bits, sets):
        row[own % np.uint64(64 * size)] = True
    words = np.packbits(bits, axis=1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * size), pa.array(words.ravel()))


@lru_cache(maxsize=8)
def _bands(percent: int) -> np.ndarray:
    """The largest set size of each band; linked sets lie in the same or in neighbouring bands."""
    tops = [0]
    while tops[-1] < 10**12:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array(tops[1:])


@lru_cache(maxsize=4096)
def _parts(band: int, percent: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Hash bounds of a band's parts, a salt for each part, the label of the band's tiles, and the spare empty parts.

    Each set may leave out so many of its empty parts, which all sets would
    share.  The label, kept in a tile's lowest bits, has the parity of the band
    and how many of the remaining tiles a set may drop.  Both are parts beyond
    the one that must be equal.  Parts are added until hardly any set has more
    empty ones than it may leave out; any number of them finds every link.
    """
    tops = _bands(percent)
    differences = 2 * int(tops[band]) * (100 - percent) // (100 + percent)
    smallest = int(tops[band - 2]) + 1 if band > 1 else 1
    spare = min(3 + differences // 32, max(0, smallest - differences - 2)) if differences else 0
    empty, parts = 0, differences + 1 + spare
    while differences and parts < 16 * smallest:
        free = exp(-smallest / parts)  # share of parts that a random set of the smallest size leaves empty
        if parts * free + 4 * sqrt(parts * free * (1 - free * (1 + smallest / parts))) <= empty + 0.1:
            break
        empty, parts = empty + 1, parts + 1
    bounds = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    salts = mixed(np.arange(parts, dtype=np.uint64) + (np.uint64(band + 1) << np.uint64(40)))
    return bounds, salts, band % 2 * _PARITY + min(spare, _PARITY - 1), empty


def tile_keys(own: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The tiles of a shingle set in its own band and the next.

    In the band of the larger of two linked sets, more of their tiles are equal
    than either may drop.
    """
    sums = np.append(np.uint64(0), np.cumsum(mixed(own)))
    band = int(np.searchsorted(_bands(percent), len(own)))
    keys = []
    for b in (band, band + 1):
        bounds, salts, label, spare = _parts(b, percent)
        cuts = np.concatenate([[0], np.searchsorted(own, bounds), [len(own)]])
        tiles = mixed(sums[cuts[1:]] - sums[cuts[:-1]] + salts) & _LABEL_OUT | np.uint64(label)
        # always the first empty parts, so that two sets leave out the same ones
        keys.append(np.delete(tiles, np.flatnonzero(cuts[1:] == cuts[:-1])[:spare]))
    return np.concatenate(keys)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _place(key: str, text: str) -> Column:
    """A number to find a row's text by: of its key, or of the text itself where the key is null."""
    return F.xxhash64(F.col(key), F.when(F.col(key).isNull(), F.col(text).cast("string")))


def describe_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS) -> DataFrame:
    """``key``, ``place``, ``n_shingles`` and ``set_id`` (null without shingles) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, part in slices(texts_of(batch.column(2))):
                sets = shingle_sets(part, size)
                count = np.array([len(s) for s in sets])
                ids = np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(count), pa.array(ids, mask=count == 0)],
                    [key, "place", "n_shingles", "set_id"])

    rows = docs.select(F.col(key), _place(key, text).alias("place"), F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(run, schema_with(rows.drop("_text"), "n_shingles long, set_id long"))


def shared_tiles(docs: DataFrame, text: str = "text", size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``tile`` and ``set_id`` of every tile that holds two or more different sets.

    Each task first gathers its own tiles: only one row of a tile goes to the
    common shuffle key, so a large group of copies is spread over all keys.
    That row has its tile in ``route`` alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles, ids = [], []
            for _, _, part in slices(texts_of(batch.column(0))):
                for own in shingle_sets(part, size):
                    if len(own):
                        tiles.append(tile_keys(own, percent))
                        ids.append(np.full(len(tiles[-1]), _set_id(own)))
            if not tiles:
                continue
            tile, set_id = np.concatenate(tiles), np.concatenate(ids)
            order = np.lexsort((set_id, tile))
            tile, set_id = tile[order], set_id[order]
            new = np.append(True, (tile[1:] != tile[:-1]) | (set_id[1:] != set_id[:-1]))
            tile, set_id = tile[new], set_id[new]
            head = np.append(True, tile[1:] != tile[:-1])
            several = np.append(~head[1:], False) | ~head
            route = np.where(head, tile, mixed(tile ^ set_id))
            # Compression in the shuffle takes out what neighbouring rows repeat: most lack a tile, and a set's rows stay together.
            together = np.argsort(set_id, kind="stable")
            yield pa.RecordBatch.from_arrays([pa.array(tile.view(np.int64), mask=head), pa.array(several), _signed(route), _signed(set_id)],
                                             ["tile", "several", "route", "set_id"]).take(pa.array(together))

    rows = docs.select(F.col(text).cast("string").alias("_text")) \
        .mapInArrow(run, "tile long, several boolean, route long, set_id long")
    route = Window.partitionBy("route")
    return rows.withColumn("low", F.min("set_id").over(route)).withColumn("high", F.max("set_id").over(route)) \
        .where("several or low < high").select(F.coalesce("tile", "route").alias("tile"), "set_id").distinct()


def _telling_tiles(tiles: DataFrame) -> DataFrame:
    """Drop the largest tiles of every set, as many as it may drop in each band.

    Two linked sets share more tiles than that, so the smallest tile they share
    stays in both.  What goes are tiles made by passages that many documents
    have in common.
    """
    sizes = tiles.groupBy("tile").agg(F.count("*").alias("size"))
    largest = Window.partitionBy("set_id", F.col("tile").bitwiseAND(_PARITY)).orderBy(F.desc("size"), F.desc("tile"))
    return tiles.join(sizes, "tile").withColumn("rank", F.row_number().over(largest)) \
        .where(F.col("rank") > F.col("tile").bitwiseAND(_PARITY - 1)).select("tile", "set_id")


def _distinct_tiles(tiles: DataFrame) -> DataFrame:
    """One tile of those that hold the same sets."""
    kept = tiles.groupBy("tile").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(set_id))").alias("members")) \
        .where("n > 1").groupBy("n", "members").agg(F.min("tile").alias("tile")).select("tile")
    return tiles.join(kept, "tile")


def few(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``BROADCAST_IDS`` rows."""
    return F.broadcast(df) if df.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else df


def _shingle_table(docs: DataFrame, described: DataFrame, tiles: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``set_id``, ``n``, both bitmaps and sorted ``shingles`` of every set in ``tiles``."""
    wanted = described.join(tiles.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("place").alias("place"))
    wanted = materialize(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column(0).to_numpy().view(np.uint64)
            for a, b, part in slices(texts_of(batch.column(1))):
                # other texts at the same place, as under a repeated key, are passed over
                sets = [s for s, wanted in zip(shingle_sets(part, size), expected[a:b]) if _set_id(s) == wanted]
                if not sets:
                    continue
                count = np.array([len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.array([_set_id(s) for s in sets])), pa.array(count),
                     _bitmaps(sets, BITMAP_WORDS), _bitmaps(sets, WIDE_WORDS),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), _signed(np.concatenate(sets)))],
                    ["set_id", "n", "bitmap", "wide", "shingles"])

    texts = docs.select(_place(key, text).alias("place"), F.col(text).cast("string").alias("_text"))
    return texts.join(few(wanted), "place").select("set_id", "_text") \
        .mapInArrow(run, "set_id long, n long, bitmap array<long>, wide array<long>, shingles array<long>")


def _may_link(percent: int, column: str = "bitmap", size: int = BITMAP_WORDS) -> Column:
    """Whether the sizes ``n``, ``p_n`` and the bitmaps of two sets allow a link."""
    # every bit that differs stands for a shingle that one of the sets lacks
    apart = sum(F.bit_count(F.col(f"p_{column}")[k].bitwiseXOR(F.col(column)[k])) for k in range(size))
    total = F.col("p_n") + F.col("n")
    shared = F.least("p_n", "n", F.floor((total - apart) / 2))
    return shared * 100 >= (total - shared) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids that link."""
    wide = sets.select("set_id", "n", "wide")
    pairs = pairs.join(wide.toDF("a", "p_n", "p_wide"), "a").join(wide.toDF("b", "n", "wide"), "b") \
        .where(_may_link(percent, "wide", WIDE_WORDS)).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(shared * 100 >= (len(x) + len(y) - shared) * percent)
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(run, "a long, b long")


def _unsettled(edges: DataFrame) -> bool:
    """Whether a node has two smaller neighbours, or a smaller and a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("upper")) \
        .union(edges.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("upper").alias("upper")) \
        .where("lower > 0 and lower + upper > 1").isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a, b``.

    Each step ties all larger neighbours of a node to its smallest one, then
    all smaller ones, until every node hangs on a root alone; the depth of a
    component halves.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while _unsettled(edges):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = edges.join(low, "a")
        edges = materialize(near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(low.select("a", F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _still_open(tiles: DataFrame, groups: DataFrame) -> DataFrame:
    """The tiles whose sets lie in different groups, with each set's group as ``component``."""
    tiles = tiles.drop("component").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    apart = tiles.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("tile")
    return materialize(tiles.join(apart, "tile"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or over others, by similarity of ``percent`` or more.

    ``size`` is the number of words in a shingle.
    Returns one row per document: ``key``, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest key it is linked with, itself included).
    Null, empty and blank texts have no shingles and link with nothing.  A row
    with a null key joins its group but never names it, so a group of null keys
    alone has a null ``component_id``.  Rows with a repeated key each keep their own row.
    """
    described = materialize(describe_sets(docs, key, text, size))
    tiles = materialize(_telling_tiles(materialize(shared_tiles(docs, text, size, percent))))
    tiles = materialize(_distinct_tiles(tiles))
    sets = materialize(_shingle_table(docs, described, tiles, key, text, size))
    open_tiles = materialize(tiles.join(sets.select("set_id", "n", "bitmap"), "set_id").withColumn("component", F.col("set_id")))
    # First every set meets one other, which settles most copies at the price of one comparison each.
    low = open_tiles.groupBy("tile").agg(F.min(F.struct("set_id", "n", "bitmap")).alias("p")) \
        .select("tile", F.col("p.set_id").alias("p_set_id"), F.col("p.n").alias("p_n"), F.col("p.bitmap").alias("p_bitmap"))
    links = _linked(low.join(open_tiles, "tile").where("p_set_id <> set_id").where(_may_link(percent))
                    .groupBy(F.col("set_id").alias("b")).agg(F.min("p_set_id").alias("a")).select("a", "b"), sets, percent)
    groups, reach = connected(links), PIVOTS
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    open_tiles = _still_open(open_tiles, groups)
    # A number from 0 to 1 for each set: tiles that share sets then also share pivots.
    draw = F.pmod(F.xxhash64("set_id"), F.lit(1 << 30)) / (1 << 30)
    while open_tiles.limit(1).count():
        sizes = open_tiles.groupBy("tile").agg(F.count("*").alias("size"))
        sized = open_tiles.join(sizes, "tile").withColumn("pivot", draw * F.col("size") < reach)
        pivots = sized.where("pivot").select("tile", *[F.col(c).alias(f"p_{c}") for c in ("set_id", "component", "n", "bitmap")])
        pairs = pivots.join(open_tiles, "tile").where("p_component <> component").where(_may_link(percent)) \
            .select(F.least("p_set_id", "set_id").alias("a"), F.greatest("p_set_id", "set_id").alias("b")).distinct()
        found = _linked(pairs, sets, percent)
        groups = connected(found.union(links))
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        # A pivot has met its whole tile.  A tile goes on while the others in it form separate groups.
        open_tiles = _still_open(sized.where("not pivot").select(open_tiles.columns), groups)
        reach *= PIVOTS

    filled = described.where("set_id is not null").select(key, "n_shingles", "set_id")
    filled = filled.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select(key, "n_shingles", F.coalesce("component", "set_id").alias("set_id"))
    smallest = filled.groupBy("set_id").agg(F.min(key).alias("component_id"), F.count("*").alias("members")).where("members > 1")
    filled = filled.join(smallest, "set_id", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
    return filled.union(described.where("set_id is null").select(key, "n_shingles", F.col(key).alias("component_id")))
