"""SentencePiece encoding and decoding with a unigram model.

The pieces of a SentencePiece model file and their log scores go into a
double-array trie over UTF-8 bytes, where a plain space stands for the
whitespace marker.  A text is cut where no piece can span, each distinct
segment of a slice is walked through the trie from all its positions at once,
and Viterbi picks the segmentation with the highest total score.  A character
without a piece falls back to the pieces of its bytes, so decoding returns
every text exactly.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import Spans, Texts, schema_with, slices, texts_of

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6  # piece types in model files
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the lowest piece
MEMO_SEGMENTS = 250_000
ENCODE_BYTES = 1 << 20  # text encoded at a time: larger slices repeat more words
LONG_SEGMENT = 64  # bytes; longer segments are solved one by one


class Vocabulary(NamedTuple):
    """Trie and pieces.  From state ``s``, byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends in a state, or -1
    scores: np.ndarray  # by id
    texts: list[bytes]  # by id; what the piece decodes to
    byte_ids: np.ndarray  # ids of the 256 byte pieces
    byte_score: float
    joins: np.ndarray  # [byte, next byte]: some piece holds the two side by side
    longest: int


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialized protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = number() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
        yield key >> 3, data[at : at + size]
        at += size


def read_pieces(data: bytes) -> list[tuple[str, float, int]]:
    """Text, score and type of every piece of a serialized SentencePiece model, in id order."""
    out = []
    for field, value in _fields(data):
        if field == 1:
            own = {1: b"", 2: struct.pack("<f", 0.0), 3: NORMAL} | dict(_fields(value))
            out.append((own[1].decode(), struct.unpack("<f", own[2])[0], own[3]))
    return out


def _double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie whose states carry the value of the key that ends there."""
    tree: dict = {}
    for key, value in keys.items():
        node = tree
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = value
    size = 4096 + 4 * sum(map(len, keys))
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0] = 0
    free, queue = 1, [(0, tree)]
    for state, node in queue:
        piece[state] = node.pop(-1, -1)
        if not node:
            continue
        children = np.array(sorted(node))
        if (check[free : free + 512] >= 0).mean() > 0.8:
            free += 512
        at = max(1, free - int(children[0]))
        while True:  # the first offset at which every child's place is free, sought in windows
            window = np.arange(at, at + 512)
            fits = (check[window[:, None] + children] < 0).all(1)
            if fits.any():
                at = int(window[fits.argmax()])
                break
            at += 512
        base[state] = at
        check[at + children] = state
        queue += [(at + int(byte), node[byte]) for byte in children]
    end = int(np.flatnonzero(check >= 0)[-1]) + 257
    return base[:end], check[:end], piece[:end]


def build_vocabulary(pieces: list[tuple[str, float, int]]) -> Vocabulary:
    """The vocabulary of ``pieces``; all 256 byte pieces must be among them."""
    texts, keys, joins = [], {}, np.zeros((256, 256), bool)
    scores, byte_ids = np.array([score for _, score, _ in pieces]), np.full(256, -1)
    for i, (text, _, kind) in enumerate(pieces):
        data = text.replace(MARKER, " ").encode()
        if kind == BYTE:
            byte_ids[int(text[3:5], 16)] = i
            data = bytes([int(text[3:5], 16)])
        elif kind in (NORMAL, USER_DEFINED):
            keys[data] = i
            joins[list(data[:-1]), list(data[1:])] = True
        texts.append(data if kind in (NORMAL, USER_DEFINED, BYTE) else b"")
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    follow = np.arange(128, 192)
    joins[:, follow] = True  # never cut inside a character
    normal = [scores[i] for i in keys.values()]
    return Vocabulary(*_double_array(keys), scores, texts, byte_ids, min(normal, default=0.0) - UNKNOWN_PENALTY,
                      joins, max(map(len, keys), default=1))


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model from a local path or the address of a shared store."""
    storage, path = fs.FileSystem.from_uri(path)
    with storage.open_input_file(path) as file:
        return build_vocabulary(read_pieces(file.read()))


def _matches(vocabulary: Vocabulary, data: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Piece ids by position and length: ``[position, length - 1]``, or -1.

    ``room`` has the bytes from each position to the end of its segment.
    """
    out = np.full((len(data), min(vocabulary.longest, int(room.max(initial=1)))), -1, np.int32)
    at, state = np.arange(len(data)), np.zeros(len(data), np.int64)
    for depth in range(out.shape[1]):
        inside = room[at] > depth
        at, state = at[inside], state[inside]
        step = vocabulary.base[state] + data[at + depth]
        found = vocabulary.check[step] == state
        at, state = at[found], step[found]
        if not len(at):
            break
        out[at, depth] = vocabulary.piece[state]
    return out


def _character_lengths(data: np.ndarray) -> np.ndarray:
    """Bytes of the character that starts with each byte."""
    return np.select([data < 0xC0, data < 0xE0, data < 0xF0], [1, 2, 3], 4)


def _solve(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all segments in a row, and the number of ids of each segment."""
    size = ends - starts
    room = np.repeat(ends, size) - np.arange(len(data))
    pieces = _matches(vocabulary, data, room)
    width = _character_lengths(data)
    # A character that is no piece by itself may be spelled in bytes.
    alone = np.take_along_axis(pieces, np.minimum(width - 1, pieces.shape[1] - 1)[:, None], 1)[:, 0] < 0
    best = np.full(len(data) + len(starts), -np.inf)  # by node; each segment has one node more than bytes
    came = np.zeros(len(best), np.int64)  # length of the edge into the node; negative: spelled in bytes
    shift = np.arange(len(starts))
    best[starts + shift] = 0

    short = np.flatnonzero(size <= LONG_SEGMENT)
    short = short[np.argsort(-size[short], kind="stable")]
    for place in range(int(size[short].max(initial=0))):
        short = short[: np.searchsorted(-size[short], -place)]  # those longer than place
        byte = starts[short] + place
        node = byte + shift[short]
        edges = pieces[byte]
        for length in np.flatnonzero((edges >= 0).any(0)) + 1:
            own = np.flatnonzero(edges[:, length - 1] >= 0)
            score = best[node[own]] + vocabulary.scores[edges[own, length - 1]]
            better = score > best[node[own] + length]
            to = node[own[better]] + length
            best[to], came[to] = score[better], length
        own = np.flatnonzero(alone[byte] & (best[node] > -np.inf))
        score, to = best[node[own]] + vocabulary.byte_score, node[own] + width[byte[own]]
        better = score > best[to]
        best[to[better]], came[to[better]] = score[better], -width[byte[own[better]]]
    for segment in np.flatnonzero(size > LONG_SEGMENT):
        a, b, s = int(starts[segment]), int(ends[segment]), int(shift[segment])
        for at in range(a, b):
            now = best[at + s]
            if now == -np.inf:
                continue
            for length in (np.flatnonzero(pieces[at] >= 0) + 1).tolist():
                score = now + vocabulary.scores[pieces[at, length - 1]]
                if score > best[at + s + length]:
                    best[at + s + length], came[at + s + length] = score, length
            if alone[at] and now + vocabulary.byte_score > best[at + s + width[at]]:
                best[at + s + width[at]], came[at + s + width[at]] = now + vocabulary.byte_score, -width[at]

    # Walk back from the segment ends, marking where each chosen edge starts.
    chosen = np.full(len(data), -1, np.int32)
    node, segment = ends + shift, np.arange(len(starts))
    while len(node):
        edge = came[node]
        node = node - np.abs(edge)
        byte = node - shift[segment]
        whole = edge > 0
        chosen[byte[whole]] = pieces[byte[whole], edge[whole] - 1]
        for k in range(4):
            spelled = byte[-edge > k] + k
            chosen[spelled] = vocabulary.byte_ids[data[spelled]]
        left = byte > starts[segment]
        node, segment = node[left], segment[left]
    used = chosen >= 0
    return chosen[used], np.add.reduceat(used.astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + counts[i] - 1`` of all ``i`` in a row."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Memo:
    """Ids of segments solved earlier in a task; it stops growing at ``MEMO_SEGMENTS``."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.starts = self.counts = np.zeros(0, np.int64)  # where each segment's ids lie in the pool
        self.pool = np.zeros(0, np.int32)

    def add(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        starts = len(self.pool) + np.cumsum(counts) - counts
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.pool = np.concatenate([self.pool, ids])


def encode(vocabulary: Vocabulary, texts: Texts, memo: Memo | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and offsets that give the ids of each text.

    A space is put before each text that is not empty, as the models expect.
    Calls that share a ``memo`` solve its segments once.
    """
    memo = memo or Memo()
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], 32)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    cut = np.ones(len(data), bool)
    cut[1:] = ~vocabulary.joins[data[:-1], data[1:]]
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    hashes, sample, member = np.unique(Spans(data).hashes(starts, ends), return_index=True, return_inverse=True)
    at = np.searchsorted(memo.hashes, hashes)
    known = np.zeros(len(hashes), bool)
    inside = at < len(memo.hashes)
    known[inside] = memo.hashes[at[inside]] == hashes[inside]
    new = sample[~known]
    size = (ends - starts)[new]
    own_starts = np.cumsum(size) - size
    ids, counts = _solve(vocabulary, data[_ragged(starts[new], size)], own_starts, own_starts + size)
    where, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    where[known], count[known] = memo.starts[at[known]], memo.counts[at[known]]
    where[~known], count[~known] = len(memo.pool) + np.cumsum(counts) - counts, counts
    out = np.concatenate([memo.pool, ids])[_ragged(where[member], count[member])]
    if len(memo.hashes) < MEMO_SEGMENTS:
        memo.add(hashes[~known], counts, ids)
    upto = np.concatenate([[0], np.cumsum(count[member])])
    return out, upto[np.searchsorted(starts, offsets)]


def decode(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The texts of piece ids, without the space that encoding put in front."""
    size = np.array([len(t) for t in vocabulary.texts])
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    pool = np.frombuffer(b"".join(vocabulary.texts), np.uint8)
    data = pool[_ragged(begin[ids], size[ids])].tobytes()
    ends = np.concatenate([[0], np.cumsum(size[ids])])[offsets]
    return [data[a + (data[a : a + 1] == b" ") : b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``tokens`` (piece ids) and ``n_tokens`` to the ``keep`` columns of each row.

    Whole texts are encoded; null and empty texts have no tokens.
    """
    keep = [c for c in docs.columns if c not in (text, "tokens", "n_tokens")] if keep is None else keep

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo()
        for batch in batches:
            for a, b, part in slices(texts_of(batch.column(batch.num_columns - 1)), ENCODE_BYTES):
                ids, offsets = encode(vocabulary, part, memo)
                tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns[:-1], tokens, pa.array(np.diff(offsets))],
                    [*batch.schema.names[:-1], "tokens", "n_tokens"])

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(run, schema_with(rows.drop("_text"), "tokens array<int>, n_tokens long"))


def decode_documents(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, decoded from piece ids, to the ``keep`` columns of each row.

    No ids, or a null list, give an empty text; bytes that form no valid UTF-8
    become replacement characters.
    """
    keep = [c for c in docs.columns if c not in (tokens, "text")] if keep is None else keep

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column(part.num_columns - 1)
                counts = np.array([n or 0 for n in lists.value_lengths().to_pylist()])
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                texts = decode(vocabulary, ids.astype(np.int64), np.concatenate([[0], np.cumsum(counts)]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                    [*part.schema.names[:-1], "text"])

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{tokens}`").cast("array<int>").alias("_tokens"))
    return rows.mapInArrow(run, schema_with(rows.drop("_tokens"), "text string"))
