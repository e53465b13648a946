"""Quality rules: text statistics and a robust multivariate outlier test.

Everything here is DataFrame expressions.  Each document gets word, symbol and
repetition statistics over its whole text.  For every language and source a
minimum-covariance-determinant estimate gives the centre and covariance of the
typical documents: from a robust start, the rows nearest to the estimate are
kept and the estimate is taken again from them, which never raises the
determinant.  A document far from its group's centre, by Mahalanobis distance,
is rejected.  How far is too far follows from the upper quartile of the group's
own distances, which no quarter of outliers can move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.session import materialize

WINDOW = 8  # words of a repeated window
SHORTEST = 20  # words
REPEATED_PERCENT = 30
COVERAGE = 0.75  # share of each group that its estimate is taken from
STEPS = 3
SMALLEST_GROUP = 50  # smaller groups are judged together with the others of their language
TYPICAL = 5.348  # median of the squared distance of six normal statistics
TAIL = 12.0  # largest squared distance of a kept document, in upper quartiles of its group
NEAR = 33.11  # squared distance that one in 100,000 normal documents exceeds; never too far
BROADCAST_GROUPS = 100_000  # group estimates sent to every task; more are joined by a shuffle

#: Least standard deviation of each transformed statistic, so that a group
#: whose documents all agree does not reject the first that differs a little.
SPREADS = {"log_words": 0.5, "word_length": 0.5, "symbols": 0.1, "dup_lines": 0.1, "repeats": 0.1, "doubled": 0.1}

_WHITE = " \t\n\x0b\f\r"
_NAMES = list(SPREADS)


def _lacks(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_doubled_words`` and ``n_repeat_words``.

    Words are runs of anything but white space.  ``n_doubled_words`` counts the
    words equal to the word before, ``n_repeat_words`` those inside eight-word
    windows that occur twice or more in the text.  A null text counts as empty;
    all its statistics are 0.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.withColumn("_body", body).drop(text) \
        .withColumn("_words", F.array_remove(F.split("_body", r"[\x20\x09-\x0D]+"), "")) \
        .withColumn("_lines", F.filter(F.split("_body", "\n"), lambda line: _lacks(line, _WHITE) != "")) \
        .withColumn("n_words", F.size("_words").cast("long")) \
        .withColumn("word_chars", F.char_length(_lacks(F.col("_body"), _WHITE)).cast("long")) \
        .withColumn("n_symbols", (F.char_length("_body") - F.char_length(_lacks(F.col("_body"), "#*$%&|<>"))).cast("long")) \
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")) \
        .withColumn("n_doubled_words", F.size(F.filter("_words", lambda w, i: w == F.get("_words", i - 1))).cast("long")) \
        .withColumn("_windows", F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))).drop("_body", "_words", "_lines")
    # Sorted with their places, equal windows are neighbours.
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    again = F.filter("_sorted", lambda w, k: (w.h == F.get("_sorted", k - 1).h) | (w.h == F.get("_sorted", k + 1).h))
    places = F.array_sort(F.transform(again, lambda w: w.i))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                          lambda a: a.n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted")


def _transformed() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "log_words": F.log1p("n_words"),
        "word_length": F.least(F.col("word_chars") / words, F.lit(30.0)),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "doubled": F.sqrt(F.col("n_doubled_words") / words),
    }


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each group's estimate to its rows; groups are broadcast only if they are few."""
    few = groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return rows.join(F.broadcast(groups) if few else groups, ["_language", "_source"])


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``_distance``, the squared Mahalanobis distance, by forward substitution."""
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"_m{i}")
        for j in range(i):
            rest = rest - F.col(f"_l{i}{j}") * F.col(f"_z{j}")
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"_l{i}{i}"))
    return rows.withColumn("_distance", sum(F.col(f"_z{i}") ** 2 for i in range(len(_NAMES)))) \
        .drop(*[f"_z{i}" for i in range(len(_NAMES))])


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group."""
    size = range(len(_NAMES))
    out = rows.groupBy("_language", "_source").agg(
        *[F.avg(_NAMES[i]).alias(f"_m{i}") for i in size],
        *[F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"_c{i}{j}") for i in size for j in range(i + 1)])
    for j in size:
        for i in range(j, len(_NAMES)):
            rest = F.col(f"_c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            if i == j:
                # the floor keeps the factor defined when a statistic hardly varies
                rest = F.sqrt(F.greatest(rest, F.lit(0.0)) + SPREADS[_NAMES[i]] ** 2)
            else:
                rest = rest / F.col(f"_l{j}{j}")
            out = out.withColumn(f"_l{i}{j}", rest)
    return out.drop(*[f"_c{i}{j}" for i in size for j in range(i + 1)])


def _quantile(column: str, share: float) -> Column:
    return F.percentile_approx(column, share, 10_000)


def judge_documents(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Add the text statistics, ``base_failed``, ``distance`` and ``kept`` to each row, without ``text``.

    ``base_failed`` marks texts below 20 words, or with more than 30 % of their
    words in repeated windows.  Estimates come from all other rows; ``distance``
    is null for rows that failed.  Null languages and sources form groups of
    their own.
    """
    values = _transformed()
    rows = text_statistics(docs, text)
    rows = rows.withColumn("base_failed", (F.col("n_words") < SHORTEST)
                           | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))) \
        .withColumn("_language", F.coalesce(F.col(language).cast("string"), F.lit(""))) \
        .withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit(""))) \
        .withColumns(values)
    rows = materialize(rows)
    good = rows.where("not base_failed")
    large = good.groupBy("_language", "_source").agg((F.count("*") >= SMALLEST_GROUP).alias("_large"))
    good = _with_groups(good, materialize(large)) \
        .withColumn("_source", F.when(F.col("_large"), F.concat(F.lit("="), "_source")).otherwise("")).drop("_large")

    # Start from medians and quartile ranges, each statistic by itself.
    start = good.groupBy("_language", "_source").agg(*[
        _quantile(name, [0.25, 0.5, 0.75]).alias(f"_q{i}") for i, name in enumerate(_NAMES)])
    start = start.select("_language", "_source", *[F.col(f"_q{i}")[1].alias(f"_m{i}") for i in range(len(_NAMES))], *[
        (F.greatest((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349, F.lit(SPREADS[_NAMES[i]])) if i == j else F.lit(0.0))
        .alias(f"_l{i}{j}") for i in range(len(_NAMES)) for j in range(i + 1)])
    estimate = materialize(start)
    for _ in range(STEPS):
        near = _distance(_with_groups(good, estimate)).select("_language", "_source", *_NAMES, "_distance")
        cut = materialize(near.groupBy("_language", "_source").agg(_quantile("_distance", COVERAGE).alias("_cut")))
        estimate = materialize(_estimate(_with_groups(near, cut).where("_distance <= _cut")))
    judged = _distance(_with_groups(good, estimate))
    middle = materialize(judged.groupBy("_language", "_source").agg(_quantile("_distance", [0.5, 0.75]).alias("_q"))
                         .select("_language", "_source", F.col("_q")[0].alias("_middle"), F.col("_q")[1].alias("_upper")))
    # Estimates from the nearest rows are too narrow; the median distance sets the scale right.
    scale = F.least(F.lit(1.0), TYPICAL / F.greatest("_middle", F.lit(1e-9)))
    judged = _with_groups(judged, middle).withColumn("distance", F.col("_distance") * scale) \
        .withColumn("kept", F.col("distance") <= F.greatest(F.lit(NEAR), TAIL * scale * F.col("_upper")))
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")).withColumn("kept", F.lit(False))
    keep = [c for c in rows.columns if c not in ("_language", "_source", *_NAMES)] + ["distance", "kept"]
    return judged.select(keep).union(failed.select(keep))
