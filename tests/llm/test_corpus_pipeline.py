"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

from __future__ import annotations

import random

import corpus_pipeline


def _text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(60))


def _stored(spark, path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    rows = [(1, _text(1)), (1, _text(1)), (2, _text(1)), (3, _text(3)), (3, _text(4)),
            (None, _text(5)), (None, _text(5)), (None, _text(6)), (None, None)]
    docs = _stored(spark, str(tmp_path / "docs"), rows)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(1, _text(1)), (3, _text(3)), (3, _text(4)), (None, _text(5)), (None, _text(6)), (None, None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_leaks_go_from_rows_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, _text(1))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _stored(spark, str(tmp_path / "docs"), [(None, _text(1)), (None, _text(2)), (7, _text(1)), (7, _text(3))])
    got = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(None, _text(2)), (7, _text(3))}
