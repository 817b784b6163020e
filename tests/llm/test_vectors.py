"""Vector searches against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np

from starloom.llm import polytope_search, pivot_search, queries

SCHEMA = "vec_id long, embedding array<float>, id string, bound int"


def _rows(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)


def _usable(folder_rows):
    return {r.vec_id: np.array(r.embedding, dtype=float) for r in folder_rows
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}


def test_greatest_inner_products_are_exact(spark, odd):
    held = {i: np.floor(256 * v) for i, v in _usable(queries.table(spark, odd, "embeddings").collect()).items()}
    expected = []
    for q in (i for i in held if i % 50 == 0):
        order = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert sorted(map(tuple, queries.greatest_inner_products(spark, odd).collect())) == sorted(expected)


def test_ties_odd_components_and_few_rows(spark):
    same = [1.0, 0.0, 0.5]
    rows = _rows(spark, [(i, same) for i in range(0, 300)] + [(300, None), (301, []), (302, [float("nan"), 1.0, 1.0]),
                                                              (303, [None, 1.0, 1.0]), (304, [0.0, 0.0, 0.0]), (305, [float("inf"), 1.0, 1.0])])
    exact = pivot_search.top_inner_products(rows, "vec_id", "embedding", every=100, k=3)
    near = polytope_search.nearest_neighbours(rows, "vec_id", "embedding", every=100, k=3)
    expected = [(0, 1, 1), (0, 2, 2), (0, 3, 3), (100, 1, 0), (100, 2, 1), (100, 3, 2), (200, 1, 0), (200, 2, 1), (200, 3, 2)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in exact.collect()) == expected
    assert sorted((r.query_id, r.rank, r.vec_id) for r in near.collect()) == expected
    few = _rows(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.1]), (2, [0.0, 1.0])])
    assert [(r.rank, r.vec_id) for r in pivot_search.top_inner_products(few, "vec_id", "embedding", 50, 5).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert [(r.rank, r.vec_id) for r in polytope_search.nearest_neighbours(few, "vec_id", "embedding", 100, 10).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    for search in (pivot_search.top_inner_products, polytope_search.nearest_neighbours):
        assert search(few.limit(0), "vec_id", "embedding", 50, 5).count() == 0


def test_repeated_ids_count_once(spark):
    vectors = [(i, [float(i % 7), float(i % 11), 1.0]) for i in range(120)]
    copies = vectors + vectors + [(119, [6.0, 10.0, 1.0])] * 5 + [(118, [50.0, 50.0, 50.0])] * 5
    for search in (pivot_search.top_inner_products, polytope_search.nearest_neighbours):
        once, often = (sorted(map(tuple, search(_rows(spark, rows).coalesce(1), "vec_id", "embedding", 50, 5).collect())) for rows in (vectors, copies))
        assert len(once) == 15 and often == once


def test_vectors_of_another_length_affect_no_other(spark):
    vectors = [(i, [float(i % 7), float(i % 11), 1.0]) for i in range(120)]
    longer = [(i, [1.0, 2.0, 3.0, float(i)]) for i in (200, 201, 250)] + [(50, [0.0] * 3 + [1.0]), (300, [1.0] * 5)]
    for search in (pivot_search.top_inner_products, polytope_search.nearest_neighbours):
        alone, mixed = (sorted(map(tuple, search(_rows(spark, rows).coalesce(1), "vec_id", "embedding", 50, 5).collect())) for rows in (vectors, vectors + longer))
        assert len(alone) == 15 and [r for r in mixed if r[0] < 200] == alone
        assert sorted((r[0], r[2]) for r in mixed if r[0] >= 200) == [(200, 201), (200, 250), (250, 200), (250, 201)]


def test_nearest_neighbours_recall_and_distances(spark, sf01):
    held = _usable(queries.table(spark, sf01, "embeddings").collect())
    found = queries.nearest_embeddings(spark, sf01).collect()
    asked = [i for i in held if i % 100 == 0]
    assert len(found) == 10 * len(asked)
    true = {q: {i for _, i in sorted((np.linalg.norm(held[q] - v), i) for i, v in held.items() if i != q)[:10]} for q in asked}
    assert sum(r.vec_id in true[r.query_id] for r in found) >= 0.9 * len(found)
    assert all(abs(r.score - np.linalg.norm(held[r.query_id] - held[r.vec_id])) < 1e-12 for r in found)
