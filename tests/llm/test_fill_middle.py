"""Rearranged documents against a plain string version, on made-up texts."""

from __future__ import annotations

import hashlib
import random

from voltlake.llm import jobs
from voltlake.llm.fill_middle import PIECE, output_pieces, output_texts


def _plain(doc_id, text):
    """Output row of one document, with whole strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    form, output, cuts = "plain", text, (None, None)
    if text and not any(m in text for m in ("<P>", "<S>", "<M>")) and h[2] % 100 < 90:
        cuts = (a, b - a)
        form = "spm" if h[3] % 100 < 20 else "psm"
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return output, (doc_id, n, form, *cuts, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def _rows():
    rng = random.Random(4)
    texts = [None, "", "a", "<", "<S", "x<P>y", "<M>", "S>é𝄞", "line\r\nbreak\x00", "é" * PIECE, "𝄞" * (2 * PIECE + 1)]
    texts += ["".join(rng.choices("ab<PSM> é𝄞\n", k=rng.randrange(1, 60))) for _ in range(150)]
    texts += ["".join(rng.choices("abc ", k=25 * PIECE + 17))] * 3
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    # repeated rows, one id with two texts, and no id
    return rows + [rows[-1], rows[-1], rows[5], (9, "another text", None), (None, texts[-1], None), (None, "no id", None)]


def test_outputs_and_restored_texts_match_whole_strings(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, "doc_id long, text string, piece string").write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in jobs.rearranged_documents(spark, str(tmp_path)).collect()]
    want = [_plain(i, t)[1] for i, t, _ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_pieces_join_to_the_output(spark):
    rows = _rows()
    pieces = output_pieces(spark.createDataFrame(rows, "doc_id long, text string, form string")).repartition(5)
    got = [(r.doc_id, r.output) for r in output_texts(pieces).collect()]
    assert sorted(got, key=str) == sorted([(i, _plain(i, t)[0]) for i, t, _ in rows], key=str)


def test_no_documents_give_no_output(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.rearranged_documents(spark, str(tmp_path)).collect() == []
