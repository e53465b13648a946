"""Language identification with hyperdimensional profiles.

Every letter gets a random vector of +1 and -1.  A three-letter window is the
product of its letters' vectors, each rotated by its place in the window, and
a text is the sum of its windows.  A language's prototype is the sum over all
its training texts; a text gets the language whose prototype has the largest
cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import Texts, schema_with, slices, texts_of

DIMENSIONS = 1024
SYMBOLS = 64  # 0: no letter, 1-26: a to z, 27-63: all other letters, hashed
UNDETERMINED = "und"


class Profiles(NamedTuple):
    """Learned languages and their unit-length prototype vectors, one row each."""

    languages: list[str]
    prototypes: np.ndarray


def letter_symbols() -> np.ndarray:
    """Symbol of each code point; upper and lower case share one."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % 37
    return table


def _letter_vectors() -> np.ndarray:
    """Vectors of the symbols at the three places of a window: ``[place, symbol, dimension]``."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in (2, 1, 0)])


def _windows(texts: Texts, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the packed three-symbol window around every letter."""
    lead = (texts.data & 0xC0) != 0x80
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(lead)])[texts.offsets]
    middle = symbols[points].astype(np.int64)
    left, right = np.zeros_like(middle), np.zeros_like(middle)
    left[1:], right[:-1] = middle[:-1], middle[1:]
    filled = starts[:-1] < starts[1:]
    left[starts[:-1][filled]] = 0
    right[starts[1:][filled] - 1] = 0
    at = np.flatnonzero(middle)
    return np.searchsorted(starts, at, side="right") - 1, (left * SYMBOLS**2 + middle * SYMBOLS + right)[at]


def bundles(texts: Texts, symbols: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The summed window vectors of each text, one row per text."""
    text, window = _windows(texts, symbols)
    seen = np.zeros(SYMBOLS**3, bool)
    seen[window] = True
    known = np.flatnonzero(seen)
    column = np.cumsum(seen) - 1
    vectors = letters[0, known // SYMBOLS**2] * letters[1, known // SYMBOLS % SYMBOLS] * letters[2, known % SYMBOLS]
    vectors = vectors.astype(np.float32)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = max(1, (1 << 21) // max(1, len(known)))  # rows whose counts are held at a time
    for row in range(0, len(texts), step):
        rows = min(step, len(texts) - row)
        a, b = np.searchsorted(text, [row, row + rows])
        counts = np.bincount((text[a:b] - row) * len(known) + column[window[a:b]], minlength=rows * len(known))
        out[row : row + rows] = counts.reshape(rows, len(known)).astype(np.float32) @ vectors
    return out


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Prototypes of every non-null value of ``language``, from all rows of ``docs``.

    Tasks sum their texts; Spark adds the sums per language and dimension, so
    only one vector per language reaches the driver.
    """
    symbols, letters = letter_symbols(), _letter_vectors()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for a, b, part in slices(texts_of(batch.column(0))):
                vectors = bundles(part, symbols, letters)
                for name in set(names[a:b]):
                    total[name] = total.get(name, 0) + vectors[names[a:b] == name].sum(0, dtype=np.float64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total)), pa.array([v.tolist() for v in total.values()])], ["language", "total"])

    rows = docs.select(F.col(text).cast("string").alias("t"), F.col(language).cast("string").alias("l")) \
        .where("t is not null and l is not null") \
        .mapInArrow(sums, "language string, total array<double>") \
        .select("language", F.posexplode("total").alias("place", "part")) \
        .groupBy("language", "place").agg(F.sum("part").alias("value")) \
        .groupBy("language").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v")) \
        .select("language", "v.value").orderBy("language").collect()
    vectors = np.array([r.value for r in rows], np.float32).reshape(len(rows), DIMENSIONS)
    # a language without any letter has no direction: its prototype stays zero
    return Profiles([r.language for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine, cut to 0..1) to the ``keep`` columns of each row.

    A null text, a text without any letter, and every text when ``profiles`` is
    empty get ``und`` and 0.  Ties go to the first language in name order.
    """
    keep = [c for c in docs.columns if c not in (text, "lang_pred", "score")] if keep is None else keep
    symbols, letters = letter_symbols(), _letter_vectors()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*profiles.languages, UNDETERMINED]
        for batch in batches:
            texts = texts_of(batch.column(batch.num_columns - 1))
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for a, b, part in slices(texts) if len(names) > 1 else ():
                vectors = bundles(part, symbols, letters)
                size = np.linalg.norm(vectors, axis=1, keepdims=True)
                has_letter = size[:, 0] > 0
                cosines = vectors @ profiles.prototypes.T / np.maximum(size, 1e-9)
                best[a:b] = np.where(has_letter, cosines.argmax(1), len(names) - 1)
                score[a:b] = np.where(has_letter, cosines.max(1).clip(0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([names[i] for i in best], pa.string()), pa.array(score)],
                [*batch.schema.names[:-1], "lang_pred", "score"])

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(label, schema_with(rows.drop("_text"), "lang_pred string, score double"))
