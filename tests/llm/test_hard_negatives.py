"""Hard negatives against comparing all rows, on vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from stagegate.llm import hard_negatives

SCHEMA = "id bigint, label bigint, vector array<bigint>, rank string"


def brute(rows, positives=5, negatives=5):
    rows = [(i, label, v) for i, label, v, _ in rows if None not in (i, label, v) and None not in v]
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for less, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 80 * -less <= 100 * -s[0] <= 100 * -less]
            found += [(anchor, positive, rank, i, -less, -score) for rank, (score, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def some_rows(seed, count, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 200, (6, 12))
    rows = [(i, int(rng.integers(3)), np.floor(centres[rng.integers(6)] + rng.normal(0, spread, 12)).astype(int).tolist(), "clash")
            for i in range(count)]
    same = rows[3][2]
    return rows + [(count + i, i % 3, same, "clash") for i in range(60)]


def test_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 40)
    for seed, spread in ((1, 5), (2, 150)):
        rows = some_rows(seed, 700, spread)
        rows += [(5000, None, [1] * 12, ""), (5010, 1, None, ""), (None, 1, [1] * 12, ""), (5020, 1, [1, None] * 6, ""),
                 (5030, 1, [300, 5], ""), (5040, 9, [7] * 12, ""), (5050, 1, [0] * 12, ""), (5060, 0, [], "")]
        got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == brute(rows)


def test_leaves_outside_the_window_are_ruled_out(spark):
    """Bounds hold for every row of a leaf, and exclude leaves where rows form groups."""
    rows = [r[:3] for r in some_rows(5, 2000, 4)]
    stored, tree = hard_negatives.build_tree(spark.createDataFrame(rows, "id bigint, label bigint, vector array<bigint>"))
    anchors = np.array([v for *_, v in rows[:50]])
    ruled_out = 0
    table = stored.toPandas()
    for leaf, members in table.groupby("leaf"):
        scores = hard_negatives.products(anchors, np.stack(members["vector"]))
        low, high = tree.scores(int(leaf), anchors)
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        ruled_out += (high < 0.9 * (anchors ** 2).sum(1)).sum()
    assert ruled_out > 0.5 * table["leaf"].nunique() * len(anchors)


def test_large_numbers_and_repeated_ids(spark):
    big = 1 << 40
    assert hard_negatives.products(np.array([[big, 1]]), np.array([[big, 0], [3, 5]])).tolist() == [[2 ** 63 - 1, 3 * big + 5]]
    rows = [(0, 1, [10, 0], ""), (0, 1, [9, 9], ""), (1, 1, [10, 0], ""), (1, 1, [10, 0], ""), (2, 2, [9, 0], ""), (3, 2, [1, 0], "")]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 100, 90)]
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0


def test_whole_vectors(spark):
    values = [[0.5, -0.001], [1.0, math.nan], [1.0, -math.inf], [None, 1.0], None, []]
    rows = spark.createDataFrame([(v,) for v in values], "v array<float>")
    got = [r[0] for r in rows.select(hard_negatives.whole_vectors(F.col("v"))).collect()]
    assert got == [[128, -1], None, None, None, None, []]
