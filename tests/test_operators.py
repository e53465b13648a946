"""Operators on rows built here: quantiles, dedup, lookups, merges, CSV landing."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import numpy as np
import pytest
from compare import data_dir

from voltlake.operators import exact_quantiles, first_per_key, last_per_key, left_lookup, upsert
from voltlake.operators.quantiles import ValueHistogram
from voltlake.plans.layers import Layers
from voltlake.plans.product import usage_fact
from voltlake.plans.quality import layer_counts
from voltlake.sources.feeds import feed_spec
from voltlake.sources.landing import MissingColumnError, read_csv_drops, to_feed_schema


def _linear(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    # a third of all rows share one value, plus nulls and negatives
    values = [0.0] * 400 + [round(rng.uniform(-50, 500), 3) for _ in range(800)] + [None] * 30
    df = spark.createDataFrame([(v,) for v in values], "value double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]
    got = exact_quantiles(df, "value", probs)
    present = [v for v in values if v is not None]
    for p, g in zip(probs, got):
        assert g == pytest.approx(_linear(present, p), abs=1e-9)


def test_exact_quantiles_small_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (2.0,), (10.0,)], "value double")
    assert exact_quantiles(df, "value", [0.5]) == [2.5]
    empty = spark.createDataFrame([(None,)], "value double")
    assert exact_quantiles(empty, "value", [0.5]) == [None]


def test_histogram_counts(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (None,), (-2.0,)], "value double")
    hist = ValueHistogram(df, "value")
    rows = {r["v"]: r["c"] for r in hist.frame.collect()}
    assert rows == {1.0: 2, None: 1, -2.0: 1}


def test_first_and_last_per_key_follow_file_order(spark):
    rows = [
        ("k1", None, "b", "f/2025-02/x.csv", 1),
        ("k1", None, "a", "f/2025-01/x.csv", 9),
        ("k1", None, "c", "f/2025-01/x.csv", 10),
        (None, None, "n1", "f/2025-01/x.csv", 3),
        (None, None, "n2", "f/2025-01/x.csv", 2),
    ]
    df = spark.createDataFrame(rows, "k string, k2 string, v string, src_file string, src_line long")
    first = {r.k: r.v for r in first_per_key(df, ["k", "k2"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k", "k2"]).collect()}
    assert first == {"k1": "a", None: "n2"}
    assert last == {"k1": "b", None: "n1"}
    once = first_per_key(df, ["k", "k2"])
    again = first_per_key(once, ["k", "k2"])
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_left_lookup_keeps_rows_and_never_matches_nulls(spark):
    left = spark.createDataFrame(
        [("U1", "m1", 1), ("U1", None, 2), (None, "m1", 3), ("U1", "m9", 4), ("U1", None, 5)],
        "u string, m string, n int",
    )
    right = spark.createDataFrame(
        [("U1", "m1", "x"), ("U1", None, "null-key"), ("U1", "\u00001", "sentinel-like")],
        "u string, m string, attr string",
    )
    out = {r.n: r.attr for r in left_lookup(left, right, ["u", "m"]).collect()}
    assert out == {1: "x", 2: None, 3: None, 4: None, 5: None}


def test_upsert_replaces_matched_keys_with_nulls_equal(spark):
    stored = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    updates = spark.createDataFrame([("a", 10), (None, 20), ("c", 30)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in upsert(stored, updates, ["k"]).collect())
    assert got == [("", 20), ("a", 10), ("b", 3), ("c", 30)]


def test_csv_lines_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="voltlake-csv-")
    path = os.path.join(folder, "utility1_meters.csv")
    with open(path, "w") as fh:
        fh.write("METER_ID,meter_type\n")
        for i in range(1, 30001):
            fh.write(f"MTR-{i:08d},T{i % 7}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_drops(spark, path, "utility1", "meters")
        splits = spark.read.option("header", True).csv(path).rdd.getNumPartitions()
        rows = df.select("meter_id", "src_line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert splits > 1
    assert len(rows) == 30000
    assert all(int(r.meter_id[4:]) == r.src_line for r in rows)


def test_csv_files_match_columns_by_their_own_header(spark):
    root = tempfile.mkdtemp(prefix="voltlake-csv-")
    columns = ["premise_id", "premise_house_num", "premise_street", "premise_city", "premise_zip", "premise_region"]
    row = ["0012", "5", 'Long "\nRoad', "Ely", "01234", "MA"]
    for name, order in (("a", 1), ("b", -1)):
        with open(os.path.join(root, f"utility2_service_points_{name}.csv"), "w", encoding="utf-8-sig") as fh:
            csv.writer(fh).writerows([columns[::order], row[::order], row[::order]])
    df = read_csv_drops(spark, root, "utility2", "service_points", multi_line=True)
    assert sorted(tuple(r) for r in df.select(*columns, "src_line").collect()) == [(*row, 1), (*row, 1), (*row, 2), (*row, 2)]
    with open(os.path.join(root, "utility2_service_points_c.csv"), "w") as fh:
        csv.writer(fh).writerows([columns[1:], row[1:]])
    with pytest.raises(MissingColumnError, match="points_c.csv.*premise_id"):
        read_csv_drops(spark, root, "utility2", "service_points", multi_line=True)


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("x", "f", 1)], "meter_type string, src_file string, src_line long")
    with pytest.raises(MissingColumnError):
        to_feed_schema(df, feed_spec("utility1", "meters"))
    ok = spark.createDataFrame([(" M ", "f", 1)], "` METER_ID ` string, src_file string, src_line long")
    assert to_feed_schema(ok, feed_spec("utility1", "meters")).columns == [
        "meter_id", "meter_type", "meter_category", "src_file", "src_line"
    ]


def test_lookup_matches_any_text_key_and_never_null(spark):
    left = spark.createDataFrame([("\x00a", 1), (None, 2), ("b", 3)], "k string, v int")
    right = spark.createDataFrame([("\x00a", "x"), (None, "y")], "k string, w string")
    got = {r.v: r.w for r in left_lookup(left, right, ["k"]).collect()}
    assert got == {1: "x", 2: None, 3: None}


def test_layer_counts_show_a_fact_with_an_extra_row(spark):
    layers = Layers(spark, data_dir("sf0.001"))
    fact = usage_fact(layers, "external")
    counts = {r.layer: r.total for r in layer_counts(layers, fact=fact.unionByName(fact.limit(1))).collect()}
    assert counts["usage_fact"] == counts["intervals"] + 1
