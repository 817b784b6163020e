"""Mined hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import os
from itertools import product

import numpy as np

from starloom.llm import hard_negatives, queries


def _expected(rows):
    """Brute force over {id: (label, vector)}."""
    found = []
    for anchor in (i for i in rows if i % 50 == 0):
        label, vector = rows[anchor]
        scored = sorted((-int(vector @ v), i, other) for i, (other, v) in rows.items() if i != anchor and len(v) == len(vector))
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


def _held(rows):
    held = {}
    for r in rows:
        if r.label is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            held[r.vec_id] = (label, np.floor(256 * np.array(r.embedding, dtype=float)))
    return held


def test_equals_brute_force(spark, sf01, odd):
    for folder in (sf01, odd):
        expected = _expected(_held(queries.table(spark, folder, "embeddings").collect()))
        assert expected and sorted(map(tuple, queries.hard_negative_pairs(spark, folder).collect())) == expected


def test_chunks_ties_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", 20)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 9, 4 + (i % 300 == 0)).astype(float).tolist(), int(i % 3), "x") for i in range(1500)]
    rows += [(2000 + i, [3.0, 3.0, 3.0, 3.0], 1, "x") for i in range(700)]  # one vector that many rows share
    rows += [(5000, None, 1, "x"), (5050, [], 1, "x"), (5100, [None, 1.0, 1.0, 1.0], 1, "x"), (5150, [1.0, float("nan"), 0.0, 0.0], 1, "x"),
             (5200, [1.0] * 4, None, "x"), (5250, [0.0] * 4, 2, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, vector string")
    table.union(table.limit(40)).write.parquet(os.path.join(tmp_path, "embeddings.parquet"))
    found = queries.hard_negative_pairs(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == _expected(_held(table.collect()))
    empty = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert hard_negatives.mine(empty, 50, 5, 3, 50, 95).count() == 0


def test_neighbours_along_the_curve_are_neighbours_in_space():
    cells = np.array(list(product(range(8), repeat=3)))
    along = cells[np.argsort(hard_negatives.hilbert_keys(cells, bits=3))]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_zone_maps_leave_out_far_blocks():
    ids, labels = np.array([0, 50]), np.array([1, 2])
    windows = hard_negatives.Windows(ids, labels, np.array([[1.0, 0.0], [-1.0, 2.0]]), np.array([0, 1]), np.array([5.0, 5.0]), np.array([9.0, 9.0]), False, 3)
    assert windows.touching(np.array([0.0, 0.0]), np.array([4.0, 1.0]), np.array([1, 2])).tolist() == []
    assert windows.touching(np.array([0.0, 0.0]), np.array([6.0, 1.0]), np.array([1, 2])).tolist() == [0]
    assert windows.touching(np.array([0.0, 3.0]), np.array([6.0, 4.0]), np.array([1])).tolist() == [1]
