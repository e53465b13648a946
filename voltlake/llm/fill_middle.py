"""Fill-in-the-middle training texts, assembled by a secondary sort.

A document is cut into prefix, middle and suffix at places drawn from its id,
and rearranged so that a model learns to write the middle last.  No task builds a
rearranged text: documents are emitted as pieces of at most ``PIECE`` code
points, repartitioned by document and sorted by output position inside the
partitions.  What reads them streams one piece at a time.  The source text
comes back by sorting the same partitions again, by what the markers in the output say.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import schema_with

PIECE = 4096  # code points
REARRANGED = 90  # percent of documents that are rearranged
SUFFIX_FIRST = 20  # percent of those that start with the suffix
SEED = "1"

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
_SOURCE_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_END = 3


def cut(text: str, key: object, seed: str = SEED) -> tuple[str, list[str]]:
    """The form of a document, ``plain``, ``psm`` or ``spm``, and the parts of its output in order.

    Places and form follow from a hash of ``seed`` and ``key``.  A text that is
    empty or holds a marker stays plain, so every marker in a rearranged output is a real one.
    """
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, form, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or form % 100 >= REARRANGED or any(marker in text for marker in MARKERS):
        return "plain", [text]
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST:
        return "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    return "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]


def output_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: str = SEED) -> DataFrame:
    """The output of every document as pieces: ``key``, ``version``, ``form``, ``position`` and ``piece``.

    The pieces of a document, in order of ``position``, make up its output; markers are
    pieces of their own.  ``version`` tells different texts under one key
    apart; fully equal rows give equal pieces.  A null text counts as empty, a
    null key as an empty one.  Other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (name, whole) in enumerate(zip(batch.column(0), batch.column(2))):
                form, parts = cut(whole.as_py() or "", name.as_py(), seed)
                pieces = [part[k : k + PIECE] for part in parts for k in range(0, max(len(part), 1), PIECE)]
                own = pa.array([at] * len(pieces))
                yield pa.RecordBatch.from_arrays(
                    [*[column.take(own) for column in batch.columns[:2]], pa.array([form] * len(pieces)),
                     pa.array(range(len(pieces)), pa.int64()), pa.array(pieces)],
                    [key, "version", "form", "position", "piece"])

    rows = docs.select(F.col(key), F.xxhash64(F.col(text).cast("string")).alias("version"), F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(run, schema_with(rows.drop("_text"), "form string, position long, piece string"))


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(document, order, piece)`` of sorted pieces; a document is its key, version and form.

    ``order`` holds the columns between the form and the piece.
    """
    for batch in batches:
        for *row, piece in zip(*[column.to_pylist() for column in batch.columns]):
            yield tuple(row[:3]), tuple(row[3:]), piece


def _batches(rows: Iterator[tuple], schema: pa.Schema, many: int = 1000) -> Iterator[pa.RecordBatch]:
    """``rows`` as batches of at most ``many`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == many:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _run_sorted(pieces: DataFrame, order: Sequence[str], stream, fields: str) -> DataFrame:
    """Sort each partition of ``pieces`` by document and ``order``, and pass its rows through ``stream``.

    The result has the key, version and form of a document, then ``fields``.
    """
    document = pieces.columns[:3]
    schema = schema_with(pieces.select(document), fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        return _batches(stream(_streamed(batches)), to_arrow_schema(schema))

    return pieces.select(*document, *order, "piece").sortWithinPartitions(*document, *order).mapInArrow(run, schema)


def _by_document(pieces: DataFrame) -> DataFrame:
    """All pieces of a document in one partition."""
    return pieces.repartition(*pieces.columns[:2])


def output_texts(pieces: DataFrame) -> DataFrame:
    """``key``, ``version``, ``form`` and the whole ``output`` of every document in ``pieces``."""

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document, own in groupby(rows, lambda row: row[0]):
            parts, copies = [], 0
            for _, (position,), piece in own:
                copies += position == 0
                if position == len(parts):
                    parts.append(piece)
            yield from [(*document, "".join(parts))] * copies

    return _run_sorted(_by_document(pieces), ["position"], join, "output string")


def verify_outputs(pieces: DataFrame) -> DataFrame:
    """Digest the output of every document, and the source text rebuilt from output and form alone.

    Returns one row per document: its key, ``version``, ``form``, ``n`` (code
    points of the source), ``prefix_chars`` and ``middle_chars`` (null if
    plain), ``output_sha256`` and ``restored_sha256``.  Rows that
    were equal in the source give as many equal rows here.
    """

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Pass on the pieces between the markers with their place in the source, then the output's digest."""
        for document, own in groupby(rows, lambda row: row[0]):
            sha, part, copies, expected = hashlib.sha256(), 0, 0, 0
            for _, (position,), piece in own:
                copies += position == 0
                if position < expected:  # the same piece of an equal row
                    continue
                expected += 1
                sha.update(piece.encode())
                if document[2] != "plain" and piece in _SOURCE_ORDER:
                    part = _SOURCE_ORDER[piece]
                else:
                    yield *document, part, position, piece
            yield *document, _END, copies, sha.hexdigest()

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document, own in groupby(rows, lambda row: row[0]):
            sha, chars = hashlib.sha256(), [0, 0, 0]
            for _, (part, position), piece in own:
                if part == _END:
                    cuts = (None, None) if document[2] == "plain" else chars[:2]
                    yield from [(*document, sum(chars), *cuts, piece, sha.hexdigest())] * position
                else:
                    sha.update(piece.encode())
                    chars[part] += len(piece)

    placed = _run_sorted(_by_document(pieces), ["position"], digest, "part int, position long, piece string")
    return _run_sorted(placed, ["part", "position"], restore,
                       "n long, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
