"""A whole benchmark table is searched, whatever its size and the length of its items."""

from __future__ import annotations

from voltlake.llm.decontaminate import search_benchmark


def test_short_items_and_parts(spark):
    long = " ".join(f"word{k * 37 % 101}" for k in range(30))
    items = [(1, "Yes"), (1, "Yes"), (2, "grey whale swims north"), (3, long), (4, ""), (5, None), (None, "lost"), (6, "yes"), (7, "forty-two")]
    docs = [(1, " yes\n"), (2, "yes, of course"), (3, "the gray whale swims north again"), (4, f"so {long.upper()} it"),
            (5, None), (6, ""), (7, "Forty-Two"), (8, "lost"), (None, "yes")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    whole = search_benchmark(df, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in whole} == {
        (1, 1, 0), (1, 6, 0), (None, 1, 0), (None, 6, 0), (3, 2, 1), (4, 3, 0), (7, 7, 0)}
    assert [(r.start_byte, r.end_byte) for r in whole if r.doc_id == 1] == [(1, 4)] * 2
    parts = search_benchmark(df, benchmark, part_bytes=40).collect()
    assert sorted(map(str, parts)) == sorted(map(str, whole))
    assert search_benchmark(df, benchmark.limit(0)).count() == 0
