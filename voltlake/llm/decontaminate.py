"""Benchmark decontamination: find copied parts of benchmark items in documents, edits included.

A passage of about 13 words starts at every word of a benchmark item, so any
quote of that length holds a whole passage.  By the q-gram lemma, a region
within ``k`` edits of a passage of ``m`` characters shares at least
``m - q + 1 - k * q`` of its q-grams, on diagonals at most ``k`` apart.  Shared
q-grams are therefore counted in overlapping bands of diagonals; only passages
that reach the bound are verified, by an alignment kept to those diagonals.
Case, and the kind and amount of white space, do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import LOWER, WHITE, Texts, schema_with, slices, texts_of
from voltlake.session import materialize

Q = 8  # bytes of a q-gram, which are read as one 64-bit number
WORDS = 13  # words of a passage; shorter items are one passage
PASSAGE = 72  # most bytes of a passage, for long words and scripts without spaces
SHORTEST = 40  # least bytes of a passage; shorter items are matched as a whole
PIECE = 8  # inside a long word, a passage starts every so many bytes
EDIT_SHARE = 0.08  # edits allowed for each byte of a passage
FILTER_BITS = 20
PART_BYTES = 4 << 20  # text of benchmark items searched for at once
SEARCH_BYTES = 1 << 20  # text searched at a time; candidates of one slice are aligned together


class Passages(NamedTuple):
    """Items, their passages, and the index of the items' q-grams.

    ``short`` has the items below ``Q`` bytes by their text.
    The passages of item ``i`` are ``own[i]`` up to ``own[i + 1]``;
    ``grams[i]`` occurs at ``first[i]`` up to ``first[i + 1]``.
    """

    items: np.ndarray
    texts: list[bytes]
    own: np.ndarray
    begin: np.ndarray  # of each passage in its item
    size: np.ndarray
    edits: np.ndarray  # allowed for each passage
    needed: np.ndarray  # shared q-grams that a region must reach
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray  # by hash: whether any q-gram has it
    short: dict[bytes, list[int]]  # places in ``items``


def _squeezed(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Lower-case texts with single spaces, and the original place of every byte left."""
    white = WHITE[texts.data]
    keep = np.ones(len(white), bool)
    keep[1:] = ~(white[1:] & white[:-1])
    keep[texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]] = True
    at = np.flatnonzero(keep)
    return Texts(np.where(white, 32, LOWER[texts.data])[at].astype(np.uint8), np.searchsorted(at, texts.offsets)), at


def _grams(data: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from each position as one number."""
    windows = np.lib.stride_tricks.sliding_window_view(data, Q) if len(data) >= Q else np.zeros((0, Q), np.uint8)
    return np.ascontiguousarray(windows).view(np.uint64)[:, 0]


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def _cuts(data: bytes) -> list[tuple[int, int]]:
    """Start and end of every passage of an item."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", data)]
    cuts = set()
    for k, (start, end) in enumerate(words):
        last = words[k + WORDS - 1][1] if k + WORDS <= len(words) else len(data) + 1
        for at in range(start, end, PIECE):
            stop = min(max(last, at + SHORTEST), at + PASSAGE)
            if stop <= len(data):
                cuts.add((at, stop))
    # The end of the item belongs to a passage too.
    if not any(stop == len(data) for _, stop in cuts):
        cuts.add((max(0, len(data) - PASSAGE), len(data)))
    return sorted(cuts)


def index_passages(items: list[tuple[int, str]]) -> Passages:
    """Cut benchmark items ``(id, text)`` into passages; empty items are left out."""
    squeezed, _ = _squeezed(texts_of(pa.array([text for _, text in items], pa.string())))
    owner, texts, brief = [], [], []
    for k, (item, _) in enumerate(items):
        data = squeezed.data[squeezed.offsets[k] : squeezed.offsets[k + 1]].tobytes().strip(b" ")
        if len(data) >= Q:
            owner.append(item)
            texts.append(data)
        elif data:
            brief.append((item, data))
    short: dict[bytes, list[int]] = {}
    for k, (_, data) in enumerate(brief, len(texts)):
        short.setdefault(data, []).append(k)
    cuts = [_cuts(t) for t in texts]
    begin, end = np.array([c for own in cuts for c in own], np.int64).reshape(-1, 2).T
    size = end - begin
    # Every edit can spoil Q q-grams, and a short item must keep one.
    edits = np.minimum((size * EDIT_SHARE).astype(np.int64), size // Q - 1)
    grams = [_grams(np.frombuffer(t, np.uint8)) for t in texts]
    flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    order = np.argsort(flat, kind="stable")
    distinct, first = np.unique(flat[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[_bucket(flat)] = True
    return Passages(np.array(owner + [item for item, _ in brief], np.int64), texts, np.cumsum([0, *map(len, cuts)]), begin, size, edits,
                    size - Q + 1 - edits * Q, distinct, np.append(first, len(flat)),
                    np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order],
                    np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])[order], seen, short)


def _ranges(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``low``, ``count`` of them, one after the other."""
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def _candidates(passages: Passages, texts: Texts) -> np.ndarray:
    """Rows ``(text, item, passage, first)`` of passages that share enough q-grams with a band from ``first`` on."""
    grams = _grams(texts.data)
    at = np.flatnonzero(passages.filter[_bucket(grams)])
    gram = np.minimum(np.searchsorted(passages.grams, grams[at]), len(passages.grams) - 1)
    found = passages.grams[gram] == grams[at]
    at, gram = at[found], gram[found]
    text = np.searchsorted(texts.offsets, at, side="right") - 1
    inside = at + Q <= texts.offsets[text + 1]
    at, gram, text = at[inside], gram[inside], text[inside]
    low, count = passages.first[gram], passages.first[gram + 1] - passages.first[gram]
    hit, at, text = _ranges(low, count), np.repeat(at, count), np.repeat(text, count)
    item, place = passages.item[hit], passages.place[hit]
    least = np.maximum(np.minimum.reduceat(passages.needed, passages.own[:-1]), 1)
    # Few items share enough q-grams with a text at all; only those are counted by band.
    _, pair, count = np.unique(text * len(passages.texts) + item, return_inverse=True, return_counts=True)
    enough = count[pair] >= least[item]
    at, text, item, place = at[enough], text[enough], item[enough], place[enough]
    # A band is twice as wide as the diagonals of one region can be apart, and bands overlap by half.
    longest = max(map(len, passages.texts))
    half = int(passages.edits.max()) + 1
    span = (len(texts.data) + longest) // half + 3
    key = (text * len(passages.texts) + item) * span + (at - place + longest) // half
    keys, band, count = np.unique(np.concatenate([key, key + 1]), return_inverse=True, return_counts=True)
    enough = count >= least[keys // span % len(passages.texts)]
    keys, rank = keys[enough], np.cumsum(enough) - 1
    spots = np.sort((rank[band] * longest + np.tile(place, 2))[enough[band]])
    # The q-grams of each passage are neighbours among the sorted places of a band.
    item = keys // span % len(passages.texts)
    count = passages.own[item + 1] - passages.own[item]
    passage, row = _ranges(passages.own[item], count), np.repeat(np.arange(len(keys)), count)
    start = row * longest + passages.begin[passage]
    shared = np.searchsorted(spots, start + passages.size[passage] - Q + 1) - np.searchsorted(spots, start)
    good = shared >= np.maximum(passages.needed[passage], 1)
    passage, row = passage[good], row[good]
    first = (keys[row] % span - 1) * half - longest + passages.begin[passage]
    return np.stack([keys[row] // span // len(passages.texts), item[row], passage, first], 1)


def _aligned(passages: Passages, texts: Texts, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits between each candidate's passage and any region on its diagonals, and that region's start and end."""
    edits, size = passages.edits[found[:, 2]], passages.size[found[:, 2]]
    most = int(passages.edits.max())
    width = 2 * (most + 1) + 2 * most + 1
    first = found[:, 3] - edits  # the alignment may leave the shared diagonals by the edits on either side
    begin, end = texts.offsets[found[:, 0]], texts.offsets[found[:, 0] + 1]
    longest = int(size.max(initial=0))
    pattern = np.zeros((len(found), longest), np.uint8)
    for row, (item, at, length) in enumerate(zip(found[:, 1], passages.begin[found[:, 2]], size)):
        pattern[row, :length] = np.frombuffer(passages.texts[item], np.uint8, length, at)
    far = np.int32(1 << 24)
    lane = np.arange(width, dtype=np.int32)
    # cost[r, d]: edits of the passage's first i bytes against a region that ends before byte first + d + i,
    # times the width, plus the lane the region starts in, counted from the last: of equal regions the shortest wins
    inside = (first[:, None] + lane >= begin[:, None]) & (first[:, None] + lane <= end[:, None])
    cost = np.where(inside, width - 1 - lane, far).astype(np.int32)
    best, start, stop = np.full(len(found), far), np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    for i in range(longest):
        place = first[:, None] + lane + i
        inside = (place >= begin[:, None]) & (place < end[:, None])
        other = texts.data[place.clip(0, len(texts.data) - 1)] != pattern[:, i, None]
        nxt = np.where(inside, cost + other * np.int32(width), far)
        nxt[:, :-1] = np.minimum(nxt[:, :-1], cost[:, 1:] + width)  # a passage byte missing from the text
        nxt = np.minimum.accumulate(nxt - lane * width, axis=1) + lane * width  # bytes added in the text
        cost = np.where((place + 1 >= begin[:, None]) & (place + 1 <= end[:, None]), nxt, far).astype(np.int32)
        done = np.flatnonzero(size == i + 1)
        least = cost[done].min(1)
        best[done] = least // width
        start[done] = first[done] + width - 1 - least % width
        stop[done] = first[done] + cost[done].argmin(1) + i + 1
    return best, start, stop


def find_passages(passages: Passages, texts: Texts) -> np.ndarray:
    """Rows ``(text, item, start, end, edits)`` of every region that matches an item, in bytes of the text.

    Matches of one item that overlap or touch are one region, with the edits of the best of them.
    An item below ``Q`` bytes matches a text that holds nothing else, since such words occur in any text.
    """
    squeezed, at = _squeezed(texts)
    found = _candidates(passages, squeezed) if passages.texts else np.zeros((0, 4), np.int64)
    rows = []
    for k in np.flatnonzero(np.diff(squeezed.offsets) < Q + 2) if passages.short else ():
        data = squeezed.data[squeezed.offsets[k] : squeezed.offsets[k + 1]].tobytes()
        start = squeezed.offsets[k] + len(data) - len(data.lstrip(b" "))
        own = passages.short.get(data.strip(b" "), [])
        rows.append(np.array([(k, item, start, start + len(data.strip(b" ")), 0) for item in own], np.int64).reshape(-1, 5))
    for k in range(0, len(found), 4096):
        part = found[k : k + 4096]
        edits, start, stop = _aligned(passages, squeezed, part)
        good = edits <= passages.edits[part[:, 2]]
        rows.append(np.stack([part[:, 0], part[:, 1], start, stop, edits], 1)[good])
    regions: list[list[int]] = []
    for row in sorted(np.concatenate(rows).tolist() if rows else []):
        if regions and regions[-1][:2] == row[:2] and row[2] <= regions[-1][3]:
            regions[-1][3:] = max(regions[-1][3], row[3]), min(regions[-1][4], row[4])
        else:
            regions.append(row)
    out = np.array(regions, np.int64).reshape(-1, 5)
    data = np.append(squeezed.data, np.uint8(32))
    for _ in range(3):  # a region never splits a UTF-8 character
        out[:, 2] -= data[out[:, 2]] & 0xC0 == 0x80
        out[:, 3] += data[out[:, 3]] & 0xC0 == 0x80
    begin = texts.offsets[out[:, 0]]
    return np.stack([out[:, 0], passages.items[out[:, 1]], at[out[:, 2]] - begin, at[out[:, 3] - 1] + 1 - begin, out[:, 4]], 1)


def find_leaks(docs: DataFrame, passages: Passages, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every region of a document that copies a benchmark item or a part of it, one row per region.

    Columns: ``key``, ``item_id``, ``start_byte`` and ``end_byte`` of the region
    in the text's UTF-8 form, and the ``edits`` of its best passage.  Whole
    texts are searched.
    Null and empty texts, and an empty benchmark, give no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, part in slices(texts_of(batch.column(1)), SEARCH_BYTES) if len(passages.items) else ():
                rows = find_passages(passages, part)
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows[:, 0] + first)), *[pa.array(rows[:, k]) for k in range(1, 5)]],
                        [key, "item_id", "start_byte", "end_byte", "edits"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text")).where("_text is not null")
    fields = "item_id long, start_byte long, end_byte long, edits long"
    return rows.mapInArrow(search, schema_with(rows.drop("_text"), fields))


def search_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """The regions of :func:`find_leaks` for a whole benchmark table.

    Every task gets a copy of the items, so a benchmark above ``part_bytes`` is
    searched in parts of about that size, each over all documents.  Repeated
    items count once; items without an id or a text are not searched.
    """
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).cast("string").alias("body")) \
        .where("item is not null and body is not null").distinct()
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = 1 + size // part_bytes
    found = None
    for k in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == k).collect()  # about part_bytes
        leaks = find_leaks(docs, index_passages(sorted((r.item, r.body) for r in own)), key, text)
        leaks = leaks if parts == 1 else materialize(leaks)
        found = leaks if found is None else found.union(leaks)
    return found
