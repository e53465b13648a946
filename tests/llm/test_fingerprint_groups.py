"""SimHash groups against a comparison of all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from voltlake.llm import jobs
from voltlake.llm.fingerprint_groups import grid_points, group_documents, linked_prints, near_patterns


def _plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\v\f\r":
        words = words.replace(white, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [words[k : k + 3] for k in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: list[int], names: list) -> list:
    """The smallest name reachable from each fingerprint over steps of at most two bits."""
    group = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    known = [n for n in names if n is not None]
    return [min((n for n, h in zip(names, group) if h == g and n in known), default=None) for g in group]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    def words(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(n)]
    out: list[str | None] = [None, "", " \n\t", "one", "ONE", "two words", "É İ ß\x1cx", "a a a a a a"]
    for _ in range(6):
        base = words(300)
        for edits in (0, 0, 1, 1, 2, 40):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out + [" ".join(words(70_000))]


def test_groups_equal_a_comparison_of_all_pairs(spark, tmp_path):
    texts = _texts()
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(None, texts[10], "x"), (None, "lone row", "x"), (7, texts[9], "y"), (7, texts[9], "y")]
    spark.createDataFrame(rows, "doc_id long, text string, component_id string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.fingerprint_components(spark, str(tmp_path)).collect()
    prints = [_plain_fingerprint(t) for _, t, _ in rows]
    want = zip([r[0] for r in rows], [f"{p:016x}" for p in prints], _components(prints, [r[0] for r in rows]))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert len({r.component_id for r in got}) < len(got) - 12  # copies did link


def test_every_close_pair_of_a_dense_cluster_is_found(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1, 1, 2**63}
    centre = rng.getrandbits(64)
    for _ in range(300):
        prints.add(centre ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(4))}))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    edges = linked_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    group = {p: p for p in signed}
    for a, b in edges:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 2
        old, new = group[a], group[b]
        group = {p: new if g == old else g for p, g in group.items()}
    for a, b in combinations(signed, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
            assert group[a] == group[b]


def test_rows_of_the_grid_are_never_broadcast(spark, capsys):
    linked_prints(spark.range(3).withColumnRenamed("id", "print")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_fingerprints_meet_where_their_bit_counts_are_near():
    rng = np.random.default_rng(1)
    own = rng.integers(-(2**63), 2**63, 200)
    row, point = grid_points(own)
    assert len(row) < 66 * len(own)
    meets = [set(point[row == k].tolist()) for k in range(len(own))]
    for k, p in enumerate(own.tolist()):
        for flips in ((3,), (8, 9), (0, 63), (20, 41)):
            other = np.array([(p & (2**64 - 1)) ^ sum(1 << b for b in flips)], np.uint64).view(np.int64)
            assert meets[k] & set(grid_points(other)[1].tolist())
    at, pattern = near_patterns(own[row], point)
    flipped = np.bitwise_count((own[row][at] ^ pattern).view(np.uint64))
    assert flipped.max() == 1 and len(pattern) == 65 * len(own)


def test_no_documents_give_no_groups(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_documents(empty).collect() == []
