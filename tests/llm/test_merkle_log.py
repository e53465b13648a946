"""Merkle manifests against a plain level-by-level tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from voltlake.llm.merkle_log import append_nodes, build_manifest, digest_row, folded, height, node_position, proof_digest, prove_rows


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[str]:
    return [level[(place >> k) ^ 1] for k, level in enumerate(levels[:-1]) if (place >> k) ^ 1 < len(level)]


@pytest.mark.parametrize("many", [1, 2, 3, 4, 5, 7, 8, 11, 100, 129])
def test_every_node_lies_at_its_closed_form_position(many):
    leaves = [_hash(str(k)) for k in range(many)]
    levels = _levels(leaves)
    log = append_nodes(leaves, height(many))
    assert log[-1] == levels[-1][0]
    positions = [node_position(k, i, many) for k, level in enumerate(levels) for i in range(len(level))]
    assert sorted(positions) == list(range(len(log)))
    assert all(log[node_position(k, i, many)] == node for k, level in enumerate(levels) for i, node in enumerate(level))


def test_proofs_lead_to_the_root_over_several_storeys(spark, tmp_path):
    rows = [(i, lang, f"text é {i}", "x") for lang, many in (("en", 37), ("de", 16), (None, 5), ("ü", 1), ("", 4)) for i in range(many)]
    rows += [(None, "en", None, "x"), (3, "en", "again", "x"), (4, "en", "text é 4", "x")]
    df = spark.createDataFrame(rows, "id long, lang string, text string, place string").repartition(6)
    df = df.withColumn("leaf", digest_row(["id", "lang", "text"]))
    manifest = build_manifest(df, "lang", "id", "leaf", str(tmp_path / "log"), levels=2)
    got = prove_rows(manifest).withColumn("folded", folded(F.col("leaf"), F.col("proof"))) \
        .withColumn("proof_digest", proof_digest(F.col("proof"))).collect()

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees: dict = {}
    for i, lang, text, _ in rows:
        trees.setdefault(lang, []).append((-1 if i is None else i, _hash(value(i), value(lang), value(text))))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    levels = {lang: _levels([leaf for _, leaf in sorted(trees[lang])]) for lang in order}
    top = _levels([levels[lang][-1][0] for lang in order])
    assert manifest.root == top[-1][0]
    assert len(got) == len(rows)
    for row in got:
        own = levels[row.lang]
        places = [k for k, leaf in enumerate(own[0]) if leaf == row.leaf]
        proofs = {_hash(*_siblings(own, k), *_siblings(top, order.index(row.lang))) for k in places}
        assert row.subroot == own[-1][0] and row.folded == manifest.root and row.proof_digest in proofs
        assert row.place == "x"


def test_no_rows_have_no_root(spark, tmp_path):
    df = spark.createDataFrame([], "id long, lang string, leaf string")
    manifest = build_manifest(df, "lang", "id", "leaf", str(tmp_path / "log"))
    assert manifest.root is None and prove_rows(manifest).collect() == []
