"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so inflected forms share weight.  Filters of one, two and three words
run over the whole text, the maximum of each filter is kept, and a logistic
layer turns the maxima into a probability.  Training runs in NumPy on a bounded
labelled sample.  A threshold is calibrated for each language that the text's
own function words show, and scores are rescaled so that every language's
threshold becomes ``DECISION``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import ALNUM, LOWER, Spans, Texts, owners, schema_with, slices, texts_of, words

DECISION = 0.7
BUCKETS = 1 << 17
PREFIXES = (3, 4, 5, 6)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8  # per width
MIN_TEXTS = 4  # a bucket seen in fewer training texts carries no weight

#: Frequent function words, for telling languages apart when thresholds are calibrated.
FUNCTION_WORDS = {
    "en": "the and of to in is that for with was",
    "fr": "le la les des et est une dans pour que",
    "de": "der die und das den ist mit von ein nicht",
    "es": "el los las del y con una por se para",
}


class ToxicityModel(NamedTuple):
    """Weights of the classifier; ``cuts`` has a threshold for each language and one for the rest."""

    embeddings: np.ndarray  # [bucket, dimension]
    filters: np.ndarray  # [place in window, dimension, filter]
    bias: np.ndarray
    output: np.ndarray  # one weight per filter, then the intercept
    cuts: np.ndarray


def _function_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all function words, and the language of each."""
    lines = [line.encode() for line in FUNCTION_WORDS.values()]
    texts = Texts(np.frombuffer(b"".join(lines), np.uint8), np.cumsum([0, *map(len, lines)]))
    starts, ends, first = words(texts, ALNUM)
    hashes = Spans(texts.data).hashes(starts, ends)
    order = np.argsort(hashes)
    return hashes[order], owners(first)[order]


def _languages(hashes: np.ndarray, first: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The language with the most function words in each text; ``len(FUNCTION_WORDS)`` if none occurs."""
    n, (function_words, language) = len(FUNCTION_WORDS), known
    at = np.minimum(np.searchsorted(function_words, hashes), len(function_words) - 1)
    hit = function_words[at] == hashes
    votes = np.bincount(owners(first)[hit] * n + language[at[hit]], minlength=(len(first) - 1) * n).reshape(-1, n)
    return np.where(votes.any(1), votes.argmax(1), n)


def _features(texts: Texts, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word, first word of each text, and the language its function words show."""
    starts, ends, first = words(texts, ALNUM)
    spans = Spans(LOWER[texts.data])
    whole = spans.hashes(starts, ends)
    parts = [whole] + [spans.hashes(starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in PREFIXES]
    return (np.stack(parts, 1) % np.uint64(BUCKETS)).astype(np.int32), first, _languages(whole, first, known)


def _convolve(model: ToxicityModel, buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter responses at every word, the padded row of each word, and each text's first row.

    Each text is followed by zero rows, so no window reaches into the next.
    """
    pad = len(WIDTHS)
    row = np.arange(len(buckets)) + pad * owners(first)
    x = np.zeros((len(buckets) + pad * len(first), DIMENSIONS), np.float32)
    total = model.embeddings[buckets[:, 0]]
    for k in range(1, buckets.shape[1]):
        total = total + model.embeddings[buckets[:, k]]
    x[row] = total
    n = len(x) - pad
    z = model.bias + sum(x[j : n + j] @ model.filters[j] for j in range(max(WIDTHS)))
    return z, row, first[:-1] + pad * np.arange(len(first) - 1)


def _probabilities(model: ToxicityModel, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    z, _, begin = _convolve(model, buckets, first)
    peaks = np.maximum(np.maximum.reduceat(z, begin, axis=0), 0)
    return 1 / (1 + np.exp(-(peaks @ model.output[:-1] + model.output[-1]).clip(-30, 30)))


def _rescaled(p: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Map 0..cut to 0..DECISION and cut..1 to DECISION..1."""
    return np.where(p < cut, p / cut * DECISION, DECISION + (p - cut) / (1 - cut) * (1 - DECISION))


def _best_cut(p: np.ndarray, y: np.ndarray) -> float:
    """The threshold with the fewest errors, midway between the scores beside it."""
    order = np.argsort(p)
    errors = np.concatenate([[0], np.cumsum(np.where(y[order] == 1, 1, -1))])
    edges = np.concatenate([[0.0], p[order], [1.0]])
    middle = (edges[:-1] + edges[1:]) / 2
    good = np.flatnonzero(errors == errors.min())
    return float(np.clip(middle[good[len(good) // 2]], 0.05, 0.95))


def train_toxicity(sample: pa.Table, epochs: int = 4, seed: int = 0) -> ToxicityModel | None:
    """Fit the classifier to a table of ``text`` and ``label`` (0 or 1); None without both labels.

    A fifth of the rows is held back to choose the thresholds.  A language with
    fewer than 20 toxic rows there uses the threshold of all languages together.
    """
    y = sample.column("label").to_numpy().astype(np.float32)
    if len(set(y.tolist())) < 2:
        return None
    rng, known = np.random.default_rng(seed), _function_hashes()
    parts, languages = [], []
    for _, _, part in slices(texts_of(sample.column("text").combine_chunks())):
        buckets, first, language = _features(part, known)
        parts += [buckets[a:b] for a, b in zip(first[:-1], first[1:])]
        languages.append(language)
    language = np.concatenate(languages)
    held = rng.random(len(y)) < 0.2

    # Embeddings start at the smoothed log odds of each bucket, which the filters then refine.
    seen = np.ones((2, BUCKETS))
    texts = np.zeros(BUCKETS)
    for i in np.flatnonzero(~held):
        own = np.unique(parts[i])
        seen[int(y[i]), own] += 1
        texts[own] += 1
    odds = np.log(seen[1] / (y[~held].sum() + 2)) - np.log(seen[0] / ((1 - y[~held]).sum() + 2))
    live = texts >= MIN_TEXTS
    count = FILTERS * len(WIDTHS)
    embeddings = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds / (len(PREFIXES) + 1)
    embeddings[~live] = 0
    filters = rng.normal(0, 0.1, (max(WIDTHS), DIMENSIONS, count)).astype(np.float32)
    filters[0, 0] += 1
    used = np.arange(max(WIDTHS))[:, None, None] < np.repeat(WIDTHS, FILTERS)[None, None, :]
    filters *= used
    output = np.concatenate([np.full(count, 1 / count), [-2.0]]).astype(np.float32)
    model = ToxicityModel(embeddings, filters, np.full(count, -0.5, np.float32), output, np.full(len(FUNCTION_WORDS) + 1, 0.5))

    squares = [np.full_like(w, 1e-3) for w in model[:4]]

    def step(k: int, gradient: np.ndarray, rate: float) -> None:
        squares[k] += gradient**2
        model[k][...] -= rate * gradient / np.sqrt(squares[k])

    train = np.flatnonzero(~held)
    for _ in range(epochs):
        rng.shuffle(train)
        for i in range(0, len(train), 64):
            rows = train[i : i + 64]
            first = np.concatenate([[0], np.cumsum([len(parts[r]) for r in rows])])
            buckets = np.concatenate([parts[r] for r in rows])
            z, row, begin = _convolve(model, buckets, first)
            ends = np.append(begin[1:], len(z))
            at = np.stack([a + z[a:b].argmax(0) for a, b in zip(begin, ends)])  # [text, filter]
            peaks = np.maximum(np.take_along_axis(z, at, 0), 0)
            p = 1 / (1 + np.exp(-(peaks @ model.output[:-1] + model.output[-1]).clip(-30, 30)))
            error = (p - y[rows]) / len(rows)
            back = error[:, None] * model.output[:-1] * (peaks > 0)
            word_at = np.full(len(z) + len(WIDTHS), -1)
            word_at[row] = np.arange(len(row))
            to_filters, to_words = np.zeros_like(model.filters), np.zeros_like(model.embeddings)
            for j in range(max(WIDTHS)):
                word = word_at[at + j]
                text, f = np.nonzero((word >= 0) & (back != 0) & used[j, 0])
                own = buckets[word[text, f]]
                vectors = model.embeddings[own].sum(1)
                np.add.at(to_filters[j].T, f, back[text, f][:, None] * vectors)
                moved = back[text, f][:, None] * model.filters[j][:, f].T
                for k in range(own.shape[1]):
                    np.add.at(to_words, own[:, k], moved)
            to_words[~live] = 0
            touched = np.flatnonzero(to_words.any(1))
            squares[0][touched] += to_words[touched] ** 2
            model.embeddings[touched] -= 0.02 * to_words[touched] / np.sqrt(squares[0][touched])
            step(1, to_filters, 0.02)
            step(2, back.sum(0), 0.02)
            step(3, np.append(error @ peaks, error.sum()), 0.05)

    p = np.concatenate([_probabilities(model, parts[r], np.array([0, len(parts[r])])) for r in np.flatnonzero(held)] or [np.zeros(0)])
    if len(p):
        model.cuts[:] = _best_cut(p, y[held])
        for k in range(len(FUNCTION_WORDS) + 1):
            own = language[held] == k
            if y[held][own].sum() >= 20:
                model.cuts[k] = _best_cut(p[own], y[held][own])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of each row with ``score`` (0..1) and ``predicted`` (score >= 0.7).

    Whole texts are scored.  Null and empty texts get the score of a text
    without words; without a model every score is 0.
    """
    keep = [c for c in docs.columns if c not in (text, "score", "predicted")] if keep is None else keep

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _function_hashes()
        for batch in batches:
            texts = texts_of(batch.column(batch.num_columns - 1))
            out = np.zeros(len(texts))
            for a, b, part in slices(texts) if model else ():
                buckets, first, language = _features(part, known)
                out[a:b] = _rescaled(_probabilities(model, buckets, first).astype(float), model.cuts[language])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(out), pa.array((out >= DECISION).astype(np.int32))],
                [*batch.schema.names[:-1], "score", "predicted"])

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(score, schema_with(rows.drop("_text"), "score double, predicted int"))
