"""Exact search against all inner products, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from careerlens.llm import pivot_search as P


def brute_force(rows, asked, k):
    rows = [r for r in rows if r[0] is not None and r[1] is not None]
    size = max(len(v) for _, v in rows)
    vectors = np.array([v + [0] * (size - len(v)) for _, v in rows])
    ids = np.array([i for i, _ in rows])
    found = []
    for at in np.flatnonzero(np.isin(ids, asked)):
        scores = vectors @ vectors[at]
        order = [x for x in np.lexsort((ids, -scores)) if ids[x] != ids[at]][:k]
        found += [(int(ids[at]), n + 1, int(ids[x]), int(scores[x])) for n, x in enumerate(order)]
    return sorted(found)


@pytest.mark.parametrize("block", [P.BLOCK, 40])
def test_top_scores_match_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(P, "BLOCK", block)
    rng = np.random.default_rng(1)
    middles = rng.integers(-200, 200, (12, 8))
    rows = [(k, (middles[k % 12] + rng.integers(-9, 9, 8)).tolist()) for k in range(500)]
    rows += [(k, rows[3][1]) for k in range(600, 700)] + [(800, [0] * 8), (801, [5]), (802, []), (803, None), (None, [1] * 8), (804, [10**6] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = [*range(0, 500, 25), *range(600, 640), 800, 801, 802, 803, 804]
    got = P.top_scores(table, table.where(F.col("vec_id").isin(asked)), 5)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, asked, 5)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, P.top_scores(table, table, 5).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert P.top_scores(table.limit(0), table.limit(0), 5).count() == 0


def test_components_become_whole_numbers(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan")]), (3, [None]), (4, None), (5, [float("-inf")]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = table.select("vec_id", P.whole_numbers(F.col("embedding"), 256)).collect()
    assert [r[1] for r in sorted(got)] == [[128, -1], None, None, None, None, []]
