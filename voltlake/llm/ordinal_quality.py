"""Quality selection with an ordinal regression on graded ratings.

A text is described by hashed features of its words: the word itself, the
shapes of its two ends, and whether it repeats the word before.  One weight
vector, shared by all grades, gives the text a position on a quality scale;
ordered thresholds on that scale separate the grades (a cumulative-link model).
From them follow the expected grade and the probability of at least a wanted
grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import WHITE, Spans, Texts, owners, schema_with, slices, texts_of, words

BUCKETS = 1 << 16
REPEAT = 0  # bucket of a word equal to the one before it
SCALE = 10.0  # features are shares of the text's words, times this

#: Class of each byte in a word's shape; punctuation stands for itself.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[48:58] = ord("0")
_SHAPES[65:91] = ord("A")
_SHAPES[97:123] = ord("a")
_SHAPES[128:] = ord("a")


class OrdinalModel(NamedTuple):
    """Shared weights and ordered thresholds; ``grades[0]`` lies below the first threshold."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Four buckets of each word, and the first word of each text."""
    starts, ends, first = words(texts, ~WHITE)
    word = Spans(texts.data).hashes(starts, ends)
    shapes = Spans(_SHAPES[texts.data])
    head = shapes.hashes(starts, np.minimum(ends, starts + 3)) + np.uint64(1)
    tail = shapes.hashes(np.maximum(starts, ends - 3), ends) + np.uint64(2)
    out = (np.stack([word, head, tail, word], 1) % np.uint64(BUCKETS - 2)).astype(np.int64) + 2
    out[:, 3] = 1
    if len(word) > 1:
        out[1:, 3][word[1:] == word[:-1]] = REPEAT
        begins = first[:-1][first[:-1] < first[1:]]
        out[begins, 3] = 1
    return out, first


def _positions(weights: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[buckets].sum(1))])
    return SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


def train_ordinal(sample: pa.Table, steps: int = 150, rate: float = 0.05, decay: float = 1e-4,
                  min_texts: int = 5) -> OrdinalModel | None:
    """Fit the model to a table of ``text`` and ``label`` (any integers, higher is better).

    Every grade weighs the same in total.  Buckets seen in fewer than
    ``min_texts`` texts get no weight.  None if there are fewer than two grades.
    """
    grades, y = np.unique(sample.column("label").to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return None
    text, bucket, share, rows = [], [], [], 0
    for _, _, part in slices(texts_of(sample.column("text").combine_chunks())):
        buckets, first = _features(part)
        pairs, counts = np.unique(owners(first)[:, None] * BUCKETS + buckets, return_counts=True)
        text.append((pairs // BUCKETS + rows).astype(np.int32))
        bucket.append((pairs % BUCKETS).astype(np.int32))
        share.append((SCALE * counts / np.diff(first)[pairs // BUCKETS]).astype(np.float32))
        rows += len(part)
    text, bucket, share = map(np.concatenate, (text, bucket, share))
    common = np.bincount(bucket, minlength=BUCKETS)[bucket] >= min_texts
    text, bucket, share = text[common], bucket[common], share[common]

    weight = 1 / np.bincount(y)[y] / len(grades)
    weights, first_cut, gaps = np.zeros(BUCKETS), np.zeros(1), np.zeros(len(grades) - 2)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (weights, first_cut, gaps)]
    upto = np.arange(len(grades) - 1)
    for t in range(1, steps + 1):
        cuts = first_cut + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        position = np.bincount(text, share * weights[bucket], minlength=len(y))
        below = _sigmoid(np.concatenate([[-30.0], cuts, [30.0]])[None, :] - position[:, None])  # P(grade < k)
        low, high = below[np.arange(len(y)), y], below[np.arange(len(y)), y + 1]
        # slopes of -log(high - low) in the two thresholds around each text's grade
        scale = weight / np.maximum(high - low, 1e-9)
        at_high, at_low = -high * (1 - high) * scale, low * (1 - low) * scale
        to_cuts = np.bincount(y, at_high, len(grades))[:-1] + np.bincount(y, at_low, len(grades))[1:]
        to_position = -(at_high + at_low)
        slopes = (np.bincount(bucket, share * to_position[text], minlength=BUCKETS) + decay * weights,
                  to_cuts.sum(keepdims=True),
                  np.array([to_cuts[upto > k].sum() for k in range(len(gaps))]) * np.exp(gaps))
        for value, slope, (mean, square) in zip((weights, first_cut, gaps), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return OrdinalModel(weights, first_cut + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]), grades)


def grade_documents(docs: DataFrame, model: OrdinalModel | None, at_least: int, text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``expected_grade`` and ``tail`` = P(grade >= ``at_least``) to the ``keep`` columns of each row.

    Whole texts are graded.  A text without words, or null, lies at the origin
    of the scale.  Without a model both columns are null.
    """
    keep = [c for c in docs.columns if c not in (text, "expected_grade", "tail")] if keep is None else keep

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                empty = pa.nulls(batch.num_rows, pa.float64())
                expected, tail = empty, empty
            else:
                place = np.concatenate([_positions(model.weights, *_features(part))
                                        for _, _, part in slices(texts_of(batch.column(batch.num_columns - 1)))] or [np.zeros(0)])
                above = _sigmoid(place[:, None] - model.thresholds)  # P(grade > k)
                expected = pa.array(model.grades[0] + above @ np.diff(model.grades))
                k = int(np.searchsorted(model.grades, at_least))
                sure = np.full(len(place), float(k == 0))
                tail = pa.array(sure if k in (0, len(model.grades)) else above[:, k - 1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], expected, tail],
                                             [*batch.schema.names[:-1], "expected_grade", "tail"])

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(grade, schema_with(rows.drop("_text"), "expected_grade double, tail double"))
