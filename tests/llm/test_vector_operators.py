"""Vector operators against brute force."""

import numpy as np
from pyspark.sql import functions as F

from folioflow.llm import components, embedding_dedup, top_k

NAN = float("nan")


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 60: 50}


def test_possible_pairs_miss_none():
    random = np.random.default_rng(0)
    a = random.standard_normal((200, 8))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    found = set(zip(*embedding_dedup.possible_pairs(a, a, 0.9), strict=True))
    assert set(zip(*np.nonzero(a @ a.T >= 0.9), strict=True)) <= found


def test_links_need_equal_labels_and_sound_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1), (7, [0.0, 0.0], 1),
            (8, [NAN, 1.0], 1), (9, [None, 1.0], 1), (10, [1.0, 0.0, 0.0], 1)]
    found = embedding_dedup.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert got == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), **{i: (0, i, True) for i in range(4, 11)}}


def test_top_scores_equal_brute_force_with_ties(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-9, 9, (300, 8)) * random.integers(1, 6, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, top_k.top_inner_products(table, F.col("vec_id") % 50 == 0).collect()))
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want
    assert top_k.top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_bounds_below_zero_lose_no_result(spark, monkeypatch):
    """Many long vectors point away from the queries, so the scores to beat are negative. Blocks are small here."""
    monkeypatch.setattr(top_k, "BLOCK", 64)
    monkeypatch.setattr(top_k, "QUERIES", 2)
    random = np.random.default_rng(6)
    queries = random.integers(5, 9, (4, 6))
    away, short = -random.integers(50, 90, (300, 6)), random.integers(-3, 4, (60, 6))
    vectors = np.concatenate([queries, away, short])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2]), (901, [3, 4]), (902, [])]
    got = sorted(map(tuple, top_k.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id").isin(0, 1, 2, 3, 900)).collect()))
    want = [(900, 1, 901, 11)]
    for q in range(4):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)
