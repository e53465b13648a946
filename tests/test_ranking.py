"""Ranks of groups that cover many partitions, against a plain count."""

from __future__ import annotations

import random

import pytest

from voltlake.operators.ranking import ranked


@pytest.fixture
def many_partitions(spark):
    """Keep small partitions apart, so that groups and ties cross their borders."""
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_ties_share_a_rank_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    # half of group "a" has the value 5, and a third of group null has none
    rows = [("a", 5.0 if i % 2 else float(rng.randrange(9)), i) for i in range(400)]
    rows += [(None, None if i % 3 == 0 else float(rng.randrange(3)), i) for i in range(90)] + [("b", -1.0, 1), ("b", -1.0, 1)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v double, id long")
    got = ranked(df, ["g"], "v", ["id"])
    assert got.columns == ["g", "v", "id", "place", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(rows)
    order = {g: sorted((-99.0 if v is None else v, i) for h, v, i in rows if h == g) for g in ("a", "b", None)}
    for g, v, i, place, rank in got:
        values = [x for x, _ in order[g]]
        assert rank == values.index(-99.0 if v is None else v) + 1
        assert order[g][place - 1] == (-99.0 if v is None else v, i)
    assert sorted(p for g, *_, p, _ in got if g == "a") == list(range(1, 401))
    spread = df.repartitionByRange("g", "v", "id").where("v = 5 and g = 'a'").selectExpr("spark_partition_id() p")
    assert spread.distinct().count() > 1


def test_a_table_without_rows_has_no_ranks(spark):
    assert ranked(spark.createDataFrame([], "v double"), [], "v").collect() == []
