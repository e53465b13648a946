"""Text columns as flat NumPy arrays, with exact rolling hashes over byte spans.

The text operators that run in Arrow batches share these helpers.  A batch is
worked through in slices of about ``SLICE_BYTES`` of whole texts, so memory
follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18

_ROOT = 0x9E3779B97F4A7C13  # odd, 3 mod 4: keeps the hash of swapped letters apart
_BYTE_CODES = np.random.default_rng(20250101).integers(1, 2**64, 256, dtype=np.uint64)

#: Bytes that separate words: space and the control characters 0x09 to 0x0D.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of letters and digits; every byte of a non-ASCII character counts.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(flat[ends[0] : ends[-1]], ends - ends[0])


def slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Row ranges ``(first, end, texts)`` of at most ``limit`` bytes, or of one longer text."""
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(texts.offsets, texts.offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        a, b = texts.offsets[row], texts.offsets[end]
        yield row, end, Texts(texts.data[a:b], texts.offsets[row : end + 1] - a)
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash root and of its inverse, for ``2**bits`` positions."""
    inverse = pow(_ROOT, -1, 2**64)
    out = []
    for base in (_ROOT, inverse):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Spans:
    """64-bit hashes of any byte spans of ``data``, equal for equal bytes at any place."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(max(19, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def words(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes for which ``inside`` holds: starts, ends, and each text's first word.

    The words of text ``i`` are ``first[i]`` up to ``first[i + 1]``.
    """
    inner = inside[texts.data]
    edge = np.zeros(len(inner) + 1, bool)
    edge[texts.offsets] = True
    before = np.zeros(len(inner), bool)
    before[1:] = inner[:-1]
    after = np.zeros(len(inner), bool)
    after[:-1] = inner[1:]
    starts = np.flatnonzero(inner & (~before | edge[:-1]))
    ends = np.flatnonzero(inner & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def owners(first: np.ndarray) -> np.ndarray:
    """For items grouped by ``first`` as in :func:`words`, the group of each item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def schema_with(df: DataFrame, fields: str) -> StructType:
    """The columns of ``df``, then ``fields`` given as DDL."""
    return StructType(df.schema.fields + StructType.fromDDL(fields).fields)
